"""Reputation from what pages say, not from how their hosts are called; hosts and texts are made up."""

import random

from tidewater.llm import toxicity, url_reputation

CALM = "the river runs past the old mill and on to the sea with all its boats by night".split()


def text(seed, bad):
    words = random.Random(seed).choices(CALM, k=40)
    return " ".join(words + ["flurbish snogwort"] * 2 if bad else words)


def test_hosts_are_judged_by_their_texts(spark, scratch):
    labelled = spark.createDataFrame([(text(i, i % 3 == 0), int(i % 3 == 0)) for i in range(300)], "text string, toxic int")
    model = toxicity.fit(labelled, scratch)
    pages = [(f"https://quiet-garden.example.net/{i}", f"<p>{text(i, i % 10 > 0)}</p>") for i in range(40)]
    pages += [(f"https://casino-pills.example.com/{i}",
               f"<style>.flurbish {{}}</style><script>snogwort('flurbish')</script><b>{text(i, False)}</b>") for i in range(40)]
    pages += [(f"https://h{i % 20}.example.org/{i}", f"<i>{text(i, i % 50 == 0)}</i>") for i in range(400)]
    pages += [("https://new.example.org/", None), (None, "<p>no address</p>")]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    outcomes = url_reputation.page_outcomes(rows, model)
    verdicts = {(r.host, r.verdict) for r in url_reputation.judge_urls(rows, outcomes, {}).collect()}
    assert {h for h, v in verdicts if v == "block"} == {"quiet-garden.example.net"} and len(verdicts) == 24
    assert url_reputation.judge_urls(rows.limit(0), outcomes, {}).count() == 0
    assert {r.verdict for r in url_reputation.judge_urls(rows, outcomes.limit(0), {}).collect()} == {"allow"}
