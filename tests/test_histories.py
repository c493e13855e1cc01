"""Page versions, shared accounts, charts, recommendations and survival chances."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from sqlcheck import check, duck
from tidewater.plans import accounts, page_versions, recommendations, survival
from tidewater.plans.web import page_metadata
from tidewater.sources.tables import PASSENGERS, read_table


def at(seconds):
    return dt.datetime(2024, 3, 1, 23, 59, 0) + dt.timedelta(seconds=seconds)


def test_page_versions_over_several_loads(spark, data_root, scratch):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        pages, root = read_table(spark, base, "raw_pages").cache(), f"{scratch}/{folder}"
        day = F.unix_date(F.to_date("created_at"))
        days = pages.select(F.percentile_approx(day, [0.3, 0.7])).first()[0]
        for part in (day < days[0], day < days[1], day >= days[1]):
            page_versions.load_fetches(spark, pages.where(part), root)
        history = page_versions.load_fetches(spark, pages, root).select(*page_versions.COLUMNS).cache()
        assert not check(history.drop("word_count"), duck(base), page_versions.PAGE_HISTORY_SQL)
        assert history.agg(F.sum("fetches")).first()[0] == pages.count()
        words = page_metadata(pages).select("page_id", F.col("word_count").alias("words"))
        assert history.join(words, "page_id").where("not word_count <=> words").count() == 0


def test_page_that_returns_to_older_content_gets_a_new_version(spark, scratch):
    html = ["a", "a", "b", "a", "a", "b"]
    fetches = spark.createDataFrame([(i, "u", h, at(60 * (i // 2))) for i, h in enumerate(html)],
                                    "page_id long, url string, html_content string, created_at timestamp_ntz")
    for upto in (1, 4, 4, 6):
        got = page_versions.load_fetches(spark, fetches.where(F.col("page_id") < upto), scratch + "/t")
    rows = got.orderBy("version").collect()
    assert [(r.version, r.page_id, r.fetches) for r in rows] == [(1, 0, 2), (2, 2, 1), (3, 3, 2), (4, 5, 1)]
    assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]


def test_plays_that_touch_do_not_overlap(spark):
    plays = [(1, "a", at(0), 60_000), (1, "b", at(60), 60_000), (1, "b", at(60), 60_000),   # one ends, one starts
             (2, "a", at(0), 90_000), (2, "a", at(30), 10_500), (2, "c", at(80), 100_000), (2, "c", at(200), 5),
             (3, "a", at(0), 3 * 3600_000), (3, "b", at(2 * 3600), 1_000), (3, "c", at(3 * 3600), 1_000),
             (4, "a", at(0), None), (4, "b", at(0), 0), (4, "c", at(0), 10)]
    got = accounts.shared_accounts(spark.createDataFrame(
        plays, "user_id long, track_id string, listen_time timestamp_ntz, listened_ms long")).orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [(2, 4, 3, 2, 20.5), (3, 3, 2, 2, 1.0)]


def test_recommendations_are_new_and_as_good_as_the_most_played(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    start = dt.datetime(2024, 12, 1)
    known = {r.track_id for r in read_table(spark, base, "tracks").select("track_id").collect()}
    heard, later, counts = defaultdict(set), set(), defaultdict(int)
    for r in read_table(spark, base, "plays").select("user_id", "track_id", "listen_time").collect():
        if r.track_id in known and r.listen_time < start:
            heard[r.user_id].add(r.track_id)
            counts[r.track_id] += 1
        elif r.track_id in known:
            later.add((r.user_id, r.track_id))
    got = defaultdict(list)
    for r in recommendations.recommend_tracks_job(spark, base).orderBy("user_id", "rank").collect():
        got[r.user_id].append((r["rank"], r.track_id))
    popular = sorted(counts, key=lambda t: -counts[t])
    hits = most_played = 0
    for user, tracks in heard.items():
        own = [t for _, t in got.pop(user, [])]
        new = [t for t in popular if t not in tracks][:10]
        assert len(own) == len(set(own)) == len(new) and not tracks & set(own) and set(own) <= set(counts)
        hits += sum((user, t) in later for t in own)
        most_played += sum((user, t) in later for t in new)
    assert not got and hits >= 0.75 * most_played > 50


def test_survival_chances_order_held_out_passengers(spark, data_root):
    passengers = read_table(spark, os.path.join(data_root, "sf0.1"), "passengers")
    got = survival.predict_survival(passengers).collect()
    assert len(got) == passengers.where("Survived is null or PassengerId % 5 = 0").count()
    known = [r for r in got if r.Survived is not None]
    yes, no = ([r.probability for r in known if r.Survived == s] for s in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    assert wins >= 0.72
    assert abs(sum(r.probability for r in known) / len(known) - len(yes) / len(known)) < 0.08


def test_survival_of_unheard_of_values(spark):
    rows = [(i, i % 2, 1 + i % 3, f"Doe, Mr. {i}", "male", 20.0 + i, 0, 0, "t", 7.0 * i, None, "N") for i in range(1, 40)]
    odd = [(45, None, None, None, None, None, None, None, None, None, None, None),
           (50, 1, 9, "no comma", "?", float("nan"), 99, 1, "t", -1.0, "c", "Z")]
    got = survival.predict_survival(spark.createDataFrame(rows + odd, PASSENGERS)).where("PassengerId > 40").collect()
    assert len(got) == 2 and all(0 <= r.probability <= 1 for r in got)

