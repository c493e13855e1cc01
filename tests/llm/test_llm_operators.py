"""Corpus operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations
from math import log10

import numpy as np
import pyarrow.dataset as ds
import pytest
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import (class_model, decontamination, language, piece_sampling, quality, sharding,
                           simhash, token_counts, training_order, url_reputation)
from tidewater.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, print int, found string"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no vocabulary")

ENGLISH = "the river runs past the old mill and on to the sea with all its boats".split()
GERMAN = "der fluss läuft an der alten mühle vorbei und mit allen booten in das meer".split()


def text(words, n, seed):
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts, copies, near copies, and odd rows: null, empty, repeated, very long."""
    out = [(i, text(ENGLISH if i % 2 else GERMAN, 60 + i, i), "en" if i % 2 else "de")
           for i in range(40)]
    out += [(50 + i, out[3][1] + " end" * (i % 3), "en") for i in range(9)]
    out += [(70, None, "en"), (71, "", None), (72, " \n\t", "de"), (None, "a text without an id", "en"),
            (73, "two words", "en"), (73, "two words", "en"), (74, "x" * 50_000, None),
            (75, text(ENGLISH, 30_000, 1), "en"), (76, "1 2 3 !!", "de")]
    return [(*row, 1, "own") for row in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


@needs_vocabulary
def test_token_counts_equal_greedy_matching(docs, none, rows):
    pieces = token_counts.read_pieces(MODEL)
    known = {p.encode() for p in pieces}

    def greedy(word):
        word, n = "▁".encode() + word, 0
        while word:
            size = next((k for k in range(min(len(word), 60), 0, -1) if word[:k] in known), None)
            if size is None:
                return 1
            word, n = word[size:], n + 1
        return n

    found = token_counts.token_counts(docs, pieces).collect()
    assert Counter(map(tuple, found)) == Counter(
        (i, sum(map(greedy, (t or "").encode().split()))) for i, t, *_ in rows)
    assert token_counts.token_counts(none, pieces).count() == 0


def test_longest_match_steps_back_over_failed_matches():
    automaton = token_counts.LongestMatch(["▁a", "▁abcd", "b", "c", "cdx", "d"])
    assert [automaton.count(w) for w in (b"abcd", b"abcdx", b"abc", b"abcz")] == [1, 1, 3, 1]


def brute_fingerprint(value):
    words = (value or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, none, rows, scratch):
    prints = [(i, brute_fingerprint(t)) for i, t, *_ in rows]
    expected = {p: {p} for _, p in prints}
    for a, b in combinations(expected, 2):
        if (a ^ b).bit_count() <= 2 and expected[a] is not expected[b]:
            joined = expected[a] | expected[b]
            expected.update(dict.fromkeys(joined, joined))
    found = simhash.near_duplicate_groups(docs, f"{scratch}/a").collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == Counter(
        (i, min((j for j, q in prints if j is not None and q in expected[p]), default=None))
        for i, p in prints)
    kept = simhash.one_per_group(docs, f"{scratch}/b")
    assert kept.columns == docs.columns and kept.count() == len({id(g) for g in expected.values()})
    assert simhash.one_per_group(none, f"{scratch}/c").count() == 0


def test_close_links_connect_a_crowd_without_all_pairs(spark, scratch):
    centre, rng = 0x0123456789ABCDEF, random.Random(5)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
              for _ in range(700)} | {rng.getrandbits(63) for _ in range(300)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "print long"),
                                f"{scratch}/links")
    pairs = {tuple(sorted(p)) for p in links.collect()}
    close = {p for p in combinations(sorted(signed), 2) if bin((p[0] ^ p[1]) & (1 << 64) - 1).count("1") <= 2}
    assert pairs <= close and len(pairs) < len(close)

    def components(edges):
        parent = {v: v for v in signed}

        def top(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in edges:
            a, b = top(a), top(b)
            parent[max(a, b)] = min(a, b)
        return {v: top(v) for v in signed}

    assert components(pairs) == components(close)


def test_thresholds_are_the_cheapest_that_suffice():
    costs = np.random.default_rng(3).random((3, 4, 50))
    costs[:, 0] = 0
    found = simhash.allocate(costs)
    assert (found.sum(0) == 0).all()
    own = sum(costs[i, found[i] + 1, np.arange(50)] for i in range(3))
    options = [(a, b, 3 - a - b) for a in range(4) for b in range(4 - a)]
    assert np.allclose(own, np.min([sum(costs[i, s[i]] for i in range(3)) for s in options], 0))


def test_components_of_a_long_path(spark, scratch):
    path = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(path, f"{scratch}/path").collect()
    assert len(found) == 200 and {r["root"] for r in found} == {0}


def test_class_model_scores(docs, none, rows, scratch):
    training = ~language.held_out(F.col("doc_id"), 7)
    found = class_model.class_model_scores(docs, training, f"{scratch}/a").collect()
    tokens = [(i, [*(t or "").encode().lower().split(), None]) for i, t, *_ in rows]
    counts = Counter(w for i, words in tokens if i is None or zlib.crc32(str(i).encode()) % 7 != 2
                     for w in words)
    n, v = sum(counts.values()), len(counts)
    expected = Counter((i, len(w), sum(x in counts for x in w), n, round(
        sum(log10((counts[x] + 1) / (n + v + 1)) for x in w), 3)) for i, w in tokens)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3))
                   for r in found) == expected
    ordinary = [r for r in found if r.doc_id is not None and r.doc_id < 40]
    assert sum(r.score for r in ordinary) > sum(r.base_score for r in ordinary)
    assert class_model.class_model_scores(none, training, f"{scratch}/b").count() == 0


def test_class_model_scores_follow_from_classes(spark, scratch, monkeypatch):
    """The score of known words from the classes alone, word by word."""
    monkeypatch.setattr(class_model, "FIRST_WORDS", 10)
    monkeypatch.setattr(class_model, "BLOCK", 300)
    texts = [text(ENGLISH if i % 2 else GERMAN, 20 + i, i) for i in range(60)]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    scored = {r.doc_id: r for r in class_model.class_model_scores(made, F.col("doc_id") < 50, scratch).collect()}
    words = {bytes(r.word).decode(): (r["class"], r.n) for r in spark.read.parquet(f"{scratch}/words").collect()}
    assert {w: n for w, (_, n) in words.items()} == Counter(w for t in texts[:50] for w in t.split())
    size, end = class_model.SIZE, class_model.CLASSES
    steps = Counter()
    for t in texts[:50]:
        of = [end, *(words[w][0] for w in t.split()), end]
        steps.update(zip(of, of[1:]))
    before, after = Counter(), Counter()
    for (a, b), n in steps.items():
        before[a] += n
        after[b] += n
    inside = Counter()
    for of, n in words.values():
        inside[of] += n
    unseen = {of for of, _ in words.values()} & set(range(end + 1, size))
    total, weight = sum(steps.values()), class_model.SMOOTHING
    for i, t in enumerate(texts):
        assert scored[i].n_known == scored[i].n_tokens == len(t.split()) + 1
        of = [end, *(words[w][0] for w in t.split()), end]
        moves = sum(log10((steps[a, b] + weight * (after[b] + 1) / (total + size)) / (before[a] + weight))
                    for a, b in zip(of, of[1:]))
        # A class in which unseen words are expected holds one token more.
        least, most = (sum(log10(words[w][1] / (inside[words[w][0]] + extra * (words[w][0] in unseen)))
                           for w in t.split()) for extra in (1, 0))
        assert moves + least - 1e-6 <= scored[i].score <= moves + most + 1e-6


def test_exchange_separates_words_of_two_languages():
    bigrams = np.zeros((9, 9), int)
    for group in ((0, 2, 4, 6), (1, 3, 5, 7)):
        for a in group:
            for b in group:
                bigrams[a, b] = 10 + a + b
    found = class_model.exchange(bigrams[:, :], 8, 2)
    assert len(set(found[[0, 2, 4, 6]])) == len(set(found[[1, 3, 5, 7]])) == 1 and found[0] != found[1]


def test_rare_words_are_classed_by_their_neighbours(spark, scratch, monkeypatch):
    """Made-up words: those in -ing stand between letters, those in -ous between digits, but for ten."""
    monkeypatch.setattr(class_model, "FIRST_WORDS", 16)
    rng = random.Random(4)
    words = ([(f"p{i}ing", "abcdefgh") for i in range(300)] + [(f"q{i}ous", "12345678") for i in range(300)]
             + [(f"odd{i}ous", "abcdefgh") for i in range(10)])
    made = spark.createDataFrame([(i, f"{rng.choice(around)} {word} {rng.choice(around)}", True)
                                  for i, (word, around) in enumerate(words)],
                                 "doc_id long, text string, training boolean")
    blocks = class_model.save(class_model.text_blocks(made), scratch, "blocks")
    counts = (made.select(F.explode(F.split("text", " ")).alias("word"))
              .withColumn("word", F.col("word").cast("binary")).groupBy("word").agg(F.count("*").alias("n")))
    found = {bytes(r.word).decode(): r["class"] for r in
             class_model.classed_words(blocks, class_model.FirstClasses(blocks, counts)).collect()}
    assert len(found) == len(words) + 16
    assert {found[f"odd{i}ous"] for i in range(10)} == {found["p1ing"]} != {found["q1ous"]}


def test_benchmark_items_in_documents(spark, docs, none, scratch):
    items = [(1, "one two three four five six seven eight nine ten eleven"), (2, None), (3, ""),
             (4, "short item"), (5, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda my")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    filler = text(ENGLISH, 50_000, 9)
    cases = [(1, f"{filler} One, two three -- four five six seven eight nine ten eleven. {filler}"),
             (2, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"),  # 7 of 8 shingles
             (3, "alpha beta gamma delta epsilon zeta eta"), (4, "Short item!"), (5, None), (6, filler)]
    made = spark.createDataFrame(cases, "doc_id long, text string")
    found = decontamination.contaminated(made, benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1.0), (2, 5, 0.875), (4, 4, 1.0)]
    clean = decontamination.without_benchmark_items(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert decontamination.contaminated(none, benchmark).count() == 0
    assert decontamination.contaminated(made, benchmark.limit(0)).count() == 0


def test_url_verdicts(spark):
    addresses = ["http://A.org/x?q", "https://www.example.org/es/1", "https://example.org/en/12#a",
                 "http://b.com/fr/1", "http://b.com/de/1", "no address", None, "http://bad.example.net/1",
                 "http://good.example.net", "http://notexample.org"]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    outcomes = spark.createDataFrame(
        [("bad.example.net", True)] * 30 + [("good.example.net", i == 0) for i in range(30)]
        + [("new.example.net", True), (None, None)], "host string, bad boolean")
    found = {r.page_id: tuple(r)[1:] for r in
             url_reputation.judge_urls(pages, outcomes, url_reputation.RULES).collect()}
    assert found == {
        0: ("a.org", "/x", "org/", "allow"), 1: ("www.example.org", "/es/1", "example.org/es/", "block"),
        2: ("example.org", "/en/12", "example.org/en/1", "block"), 3: ("b.com", "/fr/1", "com/fr/", "allow"),
        4: ("b.com", "/de/1", "com/de/", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("bad.example.net", "/1", None, "block"), 8: ("good.example.net", "", None, "allow"),
        9: ("notexample.org", "", None, "allow")}
    rate = {r.host: r.rate for r in url_reputation.host_reputation(outcomes).collect()}
    assert rate["good.example.net"] < rate["new.example.net"] < 1
    assert url_reputation.judge_urls(pages, outcomes.limit(0), {}).count() == len(addresses)


def test_hosts_full_of_spam_are_blocked(spark, scratch):
    """Pages made up for the test: one host with a spam name, one with spam texts, and ordinary ones."""
    plain, spam = text(ENGLISH, 60, 1), text([*ENGLISH, "casino", "pills"], 60, 2)
    rows = [(f"http://{host}/{i}", html) for i in range(30) for host, html in [
        ("www.cheap-pills.example.com", plain), ("quiet.example.com", spam),
        *((f"h{k}.example.com", plain) for k in range(12))]]
    rows += [("http://h1.example.com/poker", plain), ("http://adulthood.example.com/", plain)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                  "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/spam/pages.parquet")
    texts = [(i, text([*ENGLISH, "casino", "pills"] if i % 4 == 0 else ENGLISH, 60, i)) for i in range(300)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/spam/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i, _ in texts], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch}/spam/labels.parquet")
    found = url_reputation.url_reputation_job(spark, f"{scratch}/spam")
    assert {r.host for r in found.where("verdict = 'block'").collect()} == {"quiet.example.com"}


def test_registered_domains(spark):
    hosts = ["www.a.co.uk", "b.co.uk", "x.y.example.com", "example.com", "localhost", "co.uk", ""]
    made = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert [r[0] for r in made.select(url_reputation.registered_domain(F.col("host"))).collect()] == [
        "a.co.uk", "b.co.uk", "example.com", "example.com", "localhost", "co.uk", ""]


def test_quality_counts(spark, docs, rows):
    extra = "again and again we say it\nagain and again we say it\n # $5 \x0b <b> | é"
    made = docs.select("text").union(spark.createDataFrame([(extra,)], "text string"))
    found = made.select("text", quality.judged(F.col("text")).alias("found")).collect()
    for value, judged in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", value or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in (value or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(judged.quality)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", value or "")),
            len(lines) - len(set(lines)), len(covered))
        assert judged.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)


def test_clean_text_needs_no_listed_stop_words(spark):
    """Made-up texts: short English, Polish and Russian pass; a long list of names does not."""
    short = "Fresh bread costs three coins; butter costs five coins today."
    polish = ("Rano wyszedłem z domu i poszedłem na targ, bo w domu nie było już chleba. Na targu było "
              "dużo ludzi i każdy mówił o pogodzie, która w tym roku jest bardzo zła. Kupiłem chleb i ser, "
              "a potem wróciłem do domu z sąsiadem, który też był na targu i niósł w koszyku jabłka i gruszki.")
    russian = ("Утром я вышел из дома и пошёл на рынок, потому что в доме уже не было хлеба. На рынке было "
               "много людей, и все говорили о погоде, которая в этом году очень плохая. Я купил хлеб и сыр, "
               "а потом вернулся в дом с соседом, который тоже был на рынке и нёс в корзине яблоки и груши.")
    names = " ".join(f"item{i}" for i in range(60))
    made = spark.createDataFrame(enumerate([short, polish, russian, names]), "doc_id long, text string")
    assert sorted(r.doc_id for r in quality.good_documents(made).collect()) == [0, 1, 2]


def test_contained_items_equal_a_plain_search(spark, monkeypatch):
    """Texts of three different words hold many items in part; the benchmark is searched in one and in many parts."""
    draw = random.Random(5)

    def made(least, most):
        return draw.choice([" ", ", ", "\n"]).join(draw.choices(["A", "c3", "Ünder"], k=draw.randint(least, most)))

    def shingles(value):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), value or "").replace(",", " ").split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} - {()}

    texts = [(i, made(0, 200)) for i in range(150)] + [(7, made(200, 300)), (None, made(200, 300)), (500, None)]
    items = [(i, made(0, 12)) for i in range(60)] + [(99, None)]
    hits = [(d, t, i) for d, t in texts for i, item in items
            if (own := shingles(item)) and len(own & shingles(t)) >= 0.8 * len(own)]
    clean = Counter(t for _, t in texts) - Counter({t: len(texts) for _, t, _ in hits})
    assert len(hits) > 100 and len(clean) > 10
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for characters in (decontamination.PASS_CHARACTERS, 400):
        monkeypatch.setattr(decontamination, "PASS_CHARACTERS", characters)
        found = decontamination.contaminated(docs, benchmark).collect()
        assert Counter((r.doc_id, r.item_id) for r in found) == Counter((d, i) for d, _, i in hits)
        left = decontamination.without_benchmark_items(docs, benchmark).collect()
        assert Counter(r.text for r in left) == clean


def test_equal_rows_are_numbered_in_parts(spark):
    """Most rows are equal; an added column has the name of a result."""
    many = spark.range(230_000).selectExpr("cast(null as bigint) as doc_id", "cast(null as string) as text", "id as shard")
    docs = many.union(spark.range(1000).selectExpr("id", "'t'", "id"))
    found = sharding.shard_documents(docs, 3)
    counts = found.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot").alias("first"), F.max("slot").alias("last"),
                                        F.count_distinct("slot").alias("slots")).collect()
    assert sum(c.n for c in counts) == 231_000 and all((c.first, c.last, c.slots) == (0, c.n - 1, c.n) for c in counts)
    assert found.where("doc_id is null and size = 8").count() == 230_000


def test_shards_grow_by_moving_only_into_the_new_one(spark, none):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    odd = spark.createDataFrame([(None, None), (1, None), (1, None)], "doc_id long, text string")
    found = sharding.shard_documents(many.union(odd), 24).toPandas()
    assert len(found) == 6003 and set(found["size"]) == {8, 10}
    moved = found[found["shard"] != found.grown_shard]
    assert set(moved.grown_shard) == {24} and 0.02 < len(moved) / 6003 < 0.06
    sizes = found.groupby("shard").size()
    assert len(sizes) == 24 and sizes.min() > 180 and sizes.max() < 330
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert sharding.shard_documents(none, 24).count() == 0


@needs_vocabulary
def test_sampled_pieces_are_lossless_and_repeatable(docs, none):
    vocabulary = piece_sampling.read_vocabulary(MODEL)
    found = piece_sampling.sampled_pieces(docs, vocabulary)
    assert found.where("lossless = false").count() == 0
    again = piece_sampling.sampled_pieces(docs.repartition(5), vocabulary)
    assert found.exceptAll(again).count() == 0
    assert piece_sampling.sampled_pieces(none, vocabulary).count() == 0
    odd = ["", " ", "  a \n\n b\t", "▁", "日本 \U0001F600 é", "a\0b", "x" * 5000]
    pieces, ends = piece_sampling.sample([x.encode() for x in odd], np.arange(len(odd)), vocabulary)
    assert [piece_sampling.decode(p.tolist(), vocabulary).decode()
            for p in np.split(pieces, ends[:-1])] == odd


@needs_vocabulary
def test_pieces_are_drawn_with_their_probabilities():
    vocabulary = piece_sampling.read_vocabulary(MODEL)
    score = {vocabulary.pieces[i]: vocabulary.scores[i] for i in range(3, len(vocabulary.pieces))
             if i not in set(vocabulary.byte_piece)}

    def ways(rest):
        if not rest:
            yield (), 1.0
        for k in range(1, len(rest) + 1):
            if rest[:k] in score:
                for tail, p in ways(rest[k:]):
                    yield (rest[:k], *tail), p * np.exp(score[rest[:k]])

    exact = dict(ways(b" the"))
    pieces, ends = piece_sampling.sample([b"the"] * 20_000, np.arange(20_000) * 7919, vocabulary)
    drawn = Counter(tuple(vocabulary.pieces[i] for i in p) for p in np.split(pieces, ends[:-1]))
    for way, p in exact.items():
        assert abs(drawn[way] / 20_000 - p / sum(exact.values())) < 0.02


def test_language_of_held_out_documents(docs, none):
    model = language.train_on_documents(docs.where("doc_id < 60"))
    found = {r.doc_id: r.found for r in
             docs.select("doc_id", language.predict("text", model).alias("found")).collect()}
    assert all(found[i].lang == ("en" if i % 2 else "de") for i in range(40))
    assert all(tuple(found[i]) == ("und", 0.0) for i in (70, 71, 72, 76))
    assert language.predict("text", language.train(none)) is not None
    unseen = model.score("mühlen")
    assert model.languages[int(np.argmax(unseen))] == "de"


def test_language_model_counts_every_word(spark):
    """Log frequencies of words and n-grams counted one by one, also where all are equally frequent."""
    texts = [("one two three", "en"), ("Two, eins 2 zwei", "de"), ("drei", "de")]
    model = language.train(spark.createDataFrame(
        [(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, lang string").repartition(2))
    words = {lang: Counter(w for t, k in texts if k == lang for w in map(language.letters, t.split()) if w)
             for lang in ("de", "en")}

    def frequencies(entry, counts):
        kinds = len({e for c in counts.values() for e in c})
        return [np.log((c[entry] + 0.1) / (sum(c.values()) + 0.1 * kinds)) for c in counts.values()]

    for word in {w for c in words.values() for w in c}:
        assert np.allclose(model.score(word), frequencies(word, words), atol=1e-5)
    five = {lang: Counter() for lang in words}
    for lang, counts in words.items():
        for word, n in counts.items():
            for gram in language.grams(word, 5):
                five[lang][gram] += n
    # Of the groups of five letters in "threes", the model knows "<thre" and "three".
    expected = np.mean([frequencies(g, five) for g in ("<thre", "three")], axis=0)
    assert np.allclose(model.score("threes"), expected, atol=1e-5)
    assert model.score("42") is None


@needs_vocabulary
def test_training_order_round_trip(docs, rows, scratch):
    docs.write.parquet(f"{scratch}/docs")
    stored = docs.sparkSession.read.parquet(f"{scratch}/docs")
    ranks, size = training_order.read_ranks(RANKS), dict(length=64, shard_sequences=100)
    spans = training_order.write_training_order(stored, ranks, f"{scratch}/order", **size).collect()
    records = list(training_order.read_training_order(f"{scratch}/order", 0, 10**6, **size))
    assert {s.slot for s in spans} == set(range(len(records)))
    resumed = list(training_order.read_training_order(f"{scratch}/order", 150, 3, **size))
    assert all((a == b).all() for a, b in zip(resumed, records[150:153])) and len(resumed) == 3
    tokenizer = training_order.Tokenizer(ranks)
    long = [s for s in spans if s.doc_id == 75]
    tokens = Counter(t for s in long for t in records[s.slot][s.start:s.start + s.n_tokens].tolist())
    value = next(t for i, t, *_ in rows if i == 75)
    assert tokens == Counter(np.frombuffer(tokenizer.document(value), "<u2").tolist())
    assert sum(s.n_tokens for s in spans) == sum(len(tokenizer.document(t)) // 2 for _, t, *_ in rows)


@needs_vocabulary
def test_training_order_of_no_documents(none, scratch):
    ranks = training_order.read_ranks(RANKS)
    assert training_order.write_training_order(none, ranks, f"{scratch}/order").count() == 0
    assert not list(training_order.read_training_order(f"{scratch}/order", 0, 5))


def test_permutation_fills_every_slot_once():
    for n in (1, 2, 5, 1000, 4097):
        assert sorted(training_order.permute(np.arange(n), n, 3)) == list(range(n))


def test_class_model_keeps_few_blocks_in_a_file(spark, scratch, monkeypatch):
    monkeypatch.setattr(class_model, "BLOCK", 300)
    made = spark.range(0, 200, 1, 1).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(50)), lambda i: i * F.col("id") % 97)).alias("text"))
    assert class_model.class_model_scores(made, F.lit(True), scratch).count() == 200
    files = [f.count_rows() for f in ds.dataset(f"{scratch}/blocks", format="parquet").get_fragments()]
    assert sum(files) > 20 and max(files) <= class_model.BLOCKS_PER_FILE


def test_words_with_many_contexts_are_weighed_in_little_memory():
    words, size = 500, class_model.SIZE
    word, context = np.divmod(np.arange(words * 2 * size), 2 * size)
    n = 1 + (word + context) % 5
    old = class_model.CLASSES + 1 + np.arange(words) % class_model.ENDINGS
    table = np.full((size, size), 10_000.0)
    tracemalloc.start()
    best = class_model.best_classes(word, context, n, old, table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(best) == words and peak < 200e6
