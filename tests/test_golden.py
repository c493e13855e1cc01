"""Worked examples with small rows built here, including odd rows (nulls, repeats, ties)."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators import profiling, relational
from tidewater.plans import documents, learning, listening, patterns, songs, surveys, web


def rows(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_consecutive_runs_ignore_dates(spark):
    people = [120, 300, 40, 100, 101, 700, 99, 250, 160, 180, 110]
    day = dt.date(2024, 2, 1)
    visits = spark.createDataFrame([(i + 1, day + dt.timedelta(2 * i), p) for i, p in enumerate(people)],
                                   "id bigint, visit_date date, people int")
    got = patterns.consecutive_runs(visits).select("id").orderBy("id").collect()
    assert [r.id for r in got] == [4, 5, 6, 8, 9, 10, 11]
    islands = rows(patterns.island_ids(visits).select("id", "island"), ["id"])
    assert islands == [(1, 0), (2, 0), (4, 1), (5, 1), (6, 1), (8, 2), (9, 2), (10, 2), (11, 2)]


def test_cancellation_rate_example(spark):
    # Client 21 and driver 35 are banned; user 99 is unknown.
    users = spark.createDataFrame(
        [(20, "No", "client"), (21, "Yes", "client"), (22, "No", "client"), (30, "No", "driver"),
         (35, "Yes", "driver")], "users_id bigint, banned string, role string")
    done, by_client, by_driver = "completed", "cancelled_by_client", "cancelled_by_driver"
    trips = spark.createDataFrame([
        (100, 20, 30, 1, done, "2024-05-01"), (101, 22, 30, 1, by_client, "2024-05-01"),
        (102, 20, 30, 2, by_driver, "2024-05-01"), (103, 22, 30, 2, done, "2024-05-01"),
        (104, 21, 30, 1, by_client, "2024-05-01"), (105, 20, 35, 1, by_driver, "2024-05-02"),
        (106, 22, 30, 3, done, "2024-05-02"), (107, 99, 30, 3, by_client, "2024-05-03"),
    ], "id bigint, client_id bigint, driver_id bigint, city_id int, status string, "
       "request_at string")
    assert dict(rows(patterns.cancellation_rate(trips, users))) == {
        "2024-05-01": 0.5, "2024-05-02": 0.0}


def test_filtered_group_average(spark):
    boats = spark.createDataFrame(
        [("north", 12), ("north", 40), ("north", 50), ("south", 60), ("south", 9), (None, 99)],
        "harbour string, length int")
    got = rows(patterns.filtered_group_average(boats, F.col("length") > 12, "harbour", "length",
                                               "mean"))
    assert got == [("south", 60.0), ("north", 45.0)]


def test_balances_of_no_customers(spark):
    empty = spark.createDataFrame([], "c_acctbal double")
    assert rows(patterns.above_twice_mean_balance(empty)) == [(None, 0, None)]


def test_deposits_and_survival(spark):
    bank = spark.createDataFrame([("primary", "yes"), ("primary", "no"), (None, "yes"), (None, None)],
                                 "education string, deposit string")
    assert sorted(rows(surveys.deposits_by_education(bank)), key=str) == [
        ("primary", 2, 1, 0.5), (None, 2, 1, 0.5)]
    aboard = spark.createDataFrame(
        [(1, "male", 1, 8.0), (1, "male", None, 10.0), (1, "male", 0, None), (2, "female", None, None)],
        "Pclass int, Sex string, Survived int, Fare double")
    assert rows(surveys.survival_by_class(aboard), ["Pclass"]) == [
        (1, "male", 0.5, 2, 9.0), (2, "female", None, 0, None)]


def test_course_clicks(spark):
    info = spark.createDataFrame([("A", "1", 7, "Pass"), ("A", "1", 7, "Pass"), ("B", "1", 7, "Fail")],
                                 "code_module string, code_presentation string, id_student long, "
                                 "final_result string")
    clicks = spark.createDataFrame([("A", "1", 7, 3), ("A", "1", 7, 3), ("A", "1", 7, None), ("A", "2", 7, 9)],
                                   "code_module string, code_presentation string, id_student long, "
                                   "sum_click int")
    assert rows(surveys.course_clicks(clicks, info), ["code_module"]) == [
        ("A", "1", 7, "Pass", 6), ("B", "1", 7, "Fail", 0)]


def test_price_line(spark):
    prices = spark.createDataFrame(
        [("2024-03-01 09:00:00", "X", 5.0), ("01.03.2024 17:30:00", "X", 8.0),
         ("2024-03-01 17:30:00", "X", 7.0), ("2024-03-02 10:00:00", "X", 6.0),
         ("2024-03-02 11:00:00", "X", None), ("2024-02-30 10:00:00", "X", 99.0), ("soon", "X", 99.0),
         ("2024-03-03 10:00:00", "Y", 0.0)], "date string, instrument string, close double")
    first, second, third = (dt.date(2024, 3, d) for d in (1, 2, 3))
    assert rows(surveys.price_line(prices), ["instrument", "day"]) == [
        ("X", first, 8.0, 8.0, 0.0), ("X", second, 6.0, 8.0, 0.25), ("Y", third, 0.0, 0.0, None)]


def test_character_frequencies(spark):
    df = spark.createDataFrame([("abcaA",), (None,)], "t string")
    got = dict(rows(profiling.character_frequencies(df, "t")))
    assert got == {"a": 2, "b": 1, "c": 1, "A": 1}


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (2,), (3,), (3,)], "v int")
    b = spark.createDataFrame([(2,), (3,), (4,)], "v int")
    assert rows(relational.intersect_distinct(a, b), ["v"]) == [(2,), (3,)]
    m = spark.createDataFrame([({"x": 1, "y": 1, "z": 5},)], "m map<string,int>")
    assert rows(relational.distinct_map_values(m, "m"), ["value"]) == [(1,), (5,)]


def test_sort_numeric_strings(spark):
    vals = spark.createDataFrame([("1",), ("2",), ("-5",), ("-9",), ("0",), ("-10",),
                                  ("abc",), ("2",)], "value string")
    got = rows(patterns.sort_numeric_strings(vals), ["rank"])
    assert [v for v, _ in got] == ["-10", "-9", "-5", "0", "1", "2", "abc"]
    assert [r for _, r in got] == [1, 2, 3, 4, 5, 6, 7]


def test_luhn(spark):
    df = spark.createDataFrame([("123456789",), ("79927398713",)], "d string")
    got = [r[0] for r in df.select(documents.luhn_valid("d")).collect()]
    assert got == [False, True]


def test_sixteen_digit_runs(spark):
    # made-up numbers for the test
    text = ("card 4539578763621486 and 45395787636214861 plus 123 then "
            "x4111111111111111y and 4111111111111112")
    df = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    got = rows(documents.check_digit_validation(df), ["start"])
    expected = []
    for digits in ("4539578763621486", "4111111111111111", "4111111111111112"):
        start = text.index(digits) + 1
        expected.append((1, start, digits))
    assert [g[:3] for g in got] == expected
    assert [g[3] for g in got] == [True, True, False]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(1, "The cat and the dog, the end"), (2, None), (3, "  ")],
                               "doc_id bigint, text string")
    got = {r.doc_id: (r.kept, r.removed) for r in documents.remove_words(df).collect()}
    assert got[1] == (["The", "cat", "dog,", "end"], 3)
    assert got[2] == (None, 0)
    assert got[3] == ([], 0)


def test_song_feature_bins(spark):
    df = spark.createDataFrame([("a", "g", 0, 1000, None), ("b", "g", 25, None, "x,y"),
                                ("c", "g", 26, 60000, "x,,z"), ("d", "g", 100, 1, "")],
                               "track_id string, track_genre string, popularity int, "
                               "duration_ms bigint, artists string")
    got = rows(listening.song_features(df).select("track_id", "popularity_category",
                                                  "artist_count", "duration_min"),
               ["track_id"])
    assert [g[1] for g in got] == [None, "Low", "Medium", "Very High"]
    assert [g[2] for g in got] == [0, 2, 3, 1]
    assert got[2][3] == 1.0 and got[1][3] is None


def test_user_features_and_clean_users(spark):
    df = spark.createDataFrame(
        [(1, "a", " de", 5, dt.datetime(2024, 12, 31, 23, 0)),
         (2, "b", None, 18, dt.datetime(2024, 1, 1)),
         (3, None, "fr", 25, None), (4, "d", "us", 120, dt.datetime(2025, 1, 1, 0, 0, 1))],
        "user_id bigint, user_name string, user_country string, user_age int, "
        "created_at timestamp_ntz")
    feats = rows(listening.user_features(df), ["user_id"])
    assert [f[1] for f in feats] == ["Under 18", "Under 18", "18-24", None]
    assert [f[2] for f in feats] == [0, 366, None, -1]
    clean = rows(listening.clean_users(df).select("user_id", "user_country", "user_age"),
                 ["user_id"])
    assert clean == [(1, " DE", 13), (2, None, 18), (3, "FR", 25), (4, "US", 100)]


def test_listen_completion(spark):
    plays = spark.createDataFrame([(1, "t", 50_000), (1, "t", 90_000), (1, "t", 150_000),
                                   (1, "u", 10_000), (1, "t", None)],
                                  "user_id bigint, track_id string, listened_ms bigint") \
        .withColumn("listen_time", F.lit(None).cast("timestamp_ntz"))
    tracks = spark.createDataFrame([("t", "n", "a", "g", 1, 100_000)],
                                   "track_id string, track_name string, artists string, "
                                   "track_genre string, popularity int, duration_ms bigint")
    users = spark.createDataFrame([], "user_id bigint, user_name string, user_age int, "
                                      "user_country string")
    got = [(r.listened_ms, r.listen_percentage, r.complete_listen)
           for r in listening.enriched_plays(plays, tracks, users).collect()]
    assert sorted(got, key=str) == sorted([(50_000, 50.0, False), (90_000, 90.0, True),
                                           (150_000, 100.0, True), (10_000, None, False),
                                           (None, None, False)], key=str)


def test_mood_labels(spark):
    df = spark.createDataFrame([(0.81,), (0.8,), (0.4,), (0.39,), (None,)], "energy double")
    got = [r[0] for r in df.select(songs.label_mood("energy")).collect()]
    assert got == ["happy", "neutral", "neutral", "sad", "neutral"]


def test_monthly_backlog_example(spark):
    orders = spark.createDataFrame([(1, dt.datetime(2000, 10, 15)), (2, dt.datetime(2000, 11, 3)),
                                    (3, dt.datetime(2002, 5, 1))],
                                   "o_orderkey bigint, o_orderdate timestamp_ntz")
    items = spark.createDataFrame([(1, dt.datetime(2000, 12, 20), 3.0),
                                   (2, dt.datetime(2001, 1, 9), 2.0),
                                   (3, dt.datetime(2001, 1, 9), 7.0)],
                                  "l_orderkey bigint, l_shipdate timestamp_ntz, l_quantity double")
    got = rows(patterns.monthly_backlog(orders, items).select("label", "open_quantity"),
               ["label"])
    assert got[0] == ("2000-10", 3.0) and got[1] == ("2000-11", 5.0)
    assert all(q == 2.0 for _, q in got[2:])
    assert got[-1][0] == "2001-11" and len(got) == 14


def test_link_resolution_and_scope(spark):
    html = ('<a href="/b">1</a><a href="//c.org/d">2</a><a href="e.html">3</a>'
            '<a href="#f">4</a><a href=" http://g.org ">5</a><a>no href</a>')
    pages = spark.createDataFrame([(1, "https://a.org/x", html)],
                                  "page_id bigint, url string, html_content string")
    got = rows(web.extract_page_links(pages), ["position"])
    assert got == [(1, 1, "https://a.org/b"), (1, 2, "https://c.org/d"), (1, 5, "http://g.org")]
    links = spark.createDataFrame([(1, 1, "https://a.org/b?x=1#y"),
                                   (1, 2, "https://wiki.example.org/wiki/A?x#y"),
                                   (1, 3, "https://evil.com/wiki.example.org/wiki/"),
                                   (1, 4, "https://wiki.example.org/wiki/B#frag")],
                                  "page_id bigint, position int, link string")
    scoped = rows(web.scope_links(links), ["position"])
    assert scoped == [(1, 2, "https://wiki.example.org/wiki/A"),
                      (1, 4, "https://wiki.example.org/wiki/B")]
    norm = spark.createDataFrame([("https://a.org/b?x=1#y",)], "u string")
    assert norm.select(web.normalize_url("u")).first()[0] == "https://a.org/b"


def test_url_filenames(spark):
    df = spark.createDataFrame([("https://a.org/wiki/Help:B",), ("http://x/y",)], "url string")
    got = [r[0] for r in df.select(web.url_filename("url")).collect()]
    assert got == ["a.org_wiki_Help_B.html", "x_y.html"]


def test_assign_row_ids(spark):
    df = spark.createDataFrame([("s3://b/kpi.v1.csv", 2), ("s3://b/kpi.v1.csv", 1),
                                ("other.csv", 5)], "f string, k int")
    got = rows(relational.assign_row_ids(df, "f", ["k"]).select("id", "k"), ["id"])
    assert got == [("kpi_0", 1), ("kpi_1", 2), ("other_0", 5)]


def test_parse_helpers(spark):
    df = spark.createDataFrame([(2001, "Oct", "12.5"), (None, "Oct", "x"), (2001, "Foo", None)],
                               "y int, m string, t string")
    got = [tuple(r) for r in df.select(relational.parse_year_month("y", "m"),
                                       relational.coerce_numeric("t")).collect()]
    assert got == [(dt.date(2001, 10, 1), 12.5), (None, None), (None, None)]


def test_items_render_types(spark):
    df = spark.createDataFrame([("k1", dt.date(2024, 1, 2), 3, 180000.0, None)],
                               "id string, d date, n bigint, x double, s string")
    item = relational.to_items(df).first()["item"]
    assert item == {"id": "k1", "d": "2024-01-02", "n": "3", "x": "180000.0", "s": None}


def test_top_scorers_keep_ties_and_skip_null_only(spark):
    subs = spark.createDataFrame([(1, 10, 5, 0, 90.0), (1, 11, 5, 0, 90.0), (1, 12, 5, 0, 80.0),
                                  (2, 10, 6, 0, None), (1, 10, 5, 0, 90.0)],
                                 "id_assessment bigint, id_student bigint, date_submitted int, "
                                 "is_banked int, score double")
    got = rows(learning.top_scorers(subs), ["id_student"])
    assert got == [(1, 10, 5, 90.0), (1, 10, 5, 90.0), (1, 11, 5, 90.0)]


def test_distinction_anti_join_ignores_null_dates(spark):
    info = spark.createDataFrame([("A", "P", 1, "Distinction"), ("A", "P", 2, "Distinction"),
                                  ("A", "P", 3, "Pass")],
                                 "code_module string, code_presentation string, "
                                 "id_student bigint, final_result string")
    subs = spark.createDataFrame([(9, 1, None, 0, None)],
                                 "id_assessment bigint, id_student bigint, date_submitted int, "
                                 "is_banked int, score double")
    assert rows(learning.distinction_without_submission(info, subs)) == [("A", "P", 2)]


def test_dropout_rate_null_when_none(spark):
    info = spark.createDataFrame([("A", "P", "Pass"), ("B", "P", "Fail"), ("B", "P", "Pass")],
                                 "code_module string, code_presentation string, "
                                 "final_result string")
    got = rows(learning.course_dropout_rate(info))
    assert got == [("B", "P", 50.0), ("A", "P", None)]


def test_favourite_genre_ties_go_alphabetical(spark):
    fact = spark.createDataFrame([(1, "t1", "rock"), (1, "t2", "jazz"), (1, "t3", None),
                                  (2, "t1", "rock")],
                                 "user_id bigint, track_id string, track_genre string")
    fact = (fact.withColumn("user_name", F.lit("n")).withColumn("user_age", F.lit(20))
            .withColumn("age_group", F.lit("18-24")).withColumn("user_country", F.lit("DE"))
            .withColumn("listen_percentage", F.lit(None).cast("double"))
            .withColumn("complete_listen", F.lit(False)))
    got = dict(rows(listening.user_stats(fact).select("user_id", "favorite_genre")))
    assert got == {1: "jazz", 2: "rock"}
    top = rows(listening.top_genre_per_age_group(fact))
    assert top == [("18-24", "rock", 2)]
