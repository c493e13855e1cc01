"""Page parsing and link jobs, checked against a direct Python evaluation of the same rules."""

import datetime as dt
import os
import re
from collections import deque

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.functions.html import FACTS_TYPE, PAGES_AT_ONCE, page_facts, page_words, parsed
from tidewater.plans import crawl, web
from tidewater.sources.tables import read_table

# Invented pages for the test, covering nesting, entities, accents, scripts, comments,
# a repeated category, a missing headline and a truncated document.
FULL = """<!DOCTYPE html><html><head><title>T</title><script>var x = "<a href='/wiki/No'>";
</script><style>.a{}</style></head><body>
<h1 id="firstHeading"> <span>Caf&eacute; &amp; Cr&egrave;me</span>
</h1><h1 id="firstHeading">Second</h1>
<div id="mw-content-text"><p>Héllo wörld_1 <b>bold<i>er</i></b> <!-- hidden words -->
<a href="/wiki/A?x=1#top">a link</a> <a href=" //wiki.example.org/wiki/B ">b</a>
<a href="https://other.org/wiki/C">c</a><a href="#frag">f</a><a name="x">no href</a>
<script>ignored words here</script> end&nbsp;text</p></div>
<div id="mw-normal-catlinks"><a href="/wiki/Help:Category">Categories</a>:
<ul><li><a href="/wiki/Category:X"> X cat </a></li><li><a href="/wiki/Category:Y">Y <b>bold</b></a>
</li><li><a href="/wiki/Category:X"> X cat </a></li></ul></div></body></html>
"""
NO_HEADLINE = """<html><body><div id="mw-content-text"><p>only text
<a href="/wiki/A">A</a></p></div></body></html>"""
TRUNCATED = """<html><body><h1 id="firstHeading">Cut</h1><div id="mw-content-text"><p>words
<a href="/wiki/A">A</a> <a href="/wiki/Trunc"""


def test_page_facts_rules():
    f = page_facts(FULL)
    assert f["headline"] == "Café & Crème"
    assert f["categories"] == ["X cat", "Y bold", "X cat"]
    assert f["internal_links_count"] == 5
    assert f["hrefs"] == ["/wiki/A?x=1#top", "//wiki.example.org/wiki/B",
                          "https://other.org/wiki/C", "#frag", "/wiki/Help:Category",
                          "/wiki/Category:X", "/wiki/Category:Y", "/wiki/Category:X"]
    text = "Héllo wörld_1 bolder  a link b cfno href  end\xa0text"
    assert f["word_count"] == len(re.findall(r"\w+", text))
    assert f["has_content"] and f["has_categories"] and f["complete"]
    g = page_facts(NO_HEADLINE)
    assert g["headline"] == "" and g["categories"] == [] and not g["has_categories"]
    t = page_facts(TRUNCATED)
    assert t["hrefs"] == ["/wiki/A"] and not t["complete"] and t["headline"] == "Cut"


def test_page_jobs_on_built_pages(spark):
    pages = spark.createDataFrame(
        [(1, "https://wiki.example.org/wiki/Full", FULL, dt.datetime(2024, 1, 1)),
         (2, "https://wiki.example.org/wiki/Bare", NO_HEADLINE, dt.datetime(2024, 1, 2)),
         (3, "https://wiki.example.org/wiki/Cut", TRUNCATED, dt.datetime(2024, 1, 3)),
         (4, "https://wiki.example.org/wiki/Full", NO_HEADLINE, dt.datetime(2024, 1, 4))],
        "page_id bigint, url string, html_content string, created_at timestamp_ntz")
    meta = {r.page_id: r for r in web.page_metadata(pages).collect()}
    assert meta[1].headline == "Café & Crème" and meta[1].category_count == 3
    assert meta[1].filename == "wiki.example.org_wiki_Full.html"
    assert meta[1].file_size_bytes == len(FULL.encode("utf-8"))
    assert meta[2].word_count == 3
    flags = {r.page_id: (r.has_headline, r.has_content, r.has_categories, r.complete, r.valid)
             for r in web.validate_pages(pages).collect()}
    assert flags[1] == (True, True, True, True, True)
    assert flags[2] == (False, True, False, True, False)
    assert flags[3] == (True, True, False, False, False)
    scoped = sorted(tuple(r) for r in web.scoped_links(pages).collect())
    assert (1, 1, "https://wiki.example.org/wiki/A") in scoped
    assert (1, 2, "https://wiki.example.org/wiki/B") in scoped
    assert all(not link.startswith("https://other.org") for _, _, link in scoped)
    archive = {r.url: r.html_content for r in web.archive_pages(pages).collect()}
    assert archive["https://wiki.example.org/wiki/Full"] == NO_HEADLINE


def _python_links(url, html):
    scheme, host = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)", url).groups()
    out = []
    for i, href in enumerate(page_facts(html)["hrefs"], start=1):
        if href.startswith("//"):
            link = f"{scheme}:{href}"
        elif href.startswith("/"):
            link = f"{scheme}://{host}{href}"
        else:
            link = href
        if link.startswith("http"):
            out.append((i, link))
    return out


def _python_scoped(url, html):
    kept = []
    for i, link in _python_links(url, html):
        m = re.search(r"://([^/?#]*)", link)
        auth = m.group(1) if m else ""
        if auth.endswith("example.org") and link.startswith("https://wiki.example.org/wiki/"):
            kept.append((i, re.split(r"[?#]", link, maxsplit=1)[0]))
    return kept


def test_links_match_python_on_stored_pages(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    pages = read_table(spark, base, "raw_pages")
    rows = pages.collect()
    expected_links = sorted((r.page_id, i, link) for r in rows
                            for i, link in _python_links(r.url, r.html_content))
    got_links = sorted(tuple(r) for r in web.extract_page_links(pages).collect())
    assert got_links == expected_links
    expected = sorted((r.page_id, i, link) for r in rows
                      for i, link in _python_scoped(r.url, r.html_content))
    assert sorted(tuple(r) for r in web.scoped_links(pages).collect()) == expected
    urls = {r.url for r in rows}
    unseen = {link for _, _, link in expected if link not in urls}
    assert {r.link for r in web.unseen_links(pages).collect()} == unseen
    meta = {r.page_id: r for r in web.page_metadata(pages).collect()}
    for r in rows:
        f = page_facts(r.html_content)
        m = meta[r.page_id]
        assert (m.headline, list(m.categories), m.word_count, m.internal_links_count) == \
            (f["headline"], f["categories"], f["word_count"], f["internal_links_count"])


def test_crawl_matches_python_bfs_and_resumes(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    pages = read_table(spark, base, "raw_pages")
    rows = pages.collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r.created_at, r.page_id)):
        first.setdefault(r.url, r)
    edges = {u: {link for _, link in _python_scoped(u, r.html_content)}
             for u, r in first.items()}
    seeds = sorted(u for u in first if u.startswith(web.PORTAL_PREFIX))
    depth = {u: 0 for u in seeds}
    queue = deque(seeds)
    while queue:
        u = queue.popleft()
        for v in edges.get(u, ()):
            if v not in depth:
                depth[v] = depth[u] + 1
                queue.append(v)
    expected = sorted((u, d, u in first) for u, d in depth.items())
    state = os.path.join(scratch, "state")
    got = sorted(tuple(r) for r in crawl.crawl_reachable(spark, pages, state).collect())
    assert got == expected
    again = sorted(tuple(r) for r in crawl.crawl_reachable(spark, pages, state).collect())
    assert again == expected
    logged = spark.read.parquet(os.path.join(state, "fetch_log"))
    assert logged.count() == sum(1 for _, _, s in expected if s)


def test_load_pages_is_idempotent(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    meta = web.page_metadata(read_table(spark, base, "raw_pages"))
    root = os.path.join(scratch, "db")
    first = web.load_pages(spark, meta, root)
    pages = sorted(tuple(r) for r in first["pages"].collect())
    cats = sorted(tuple(r) for r in first["categories"].collect())
    bridge = sorted(tuple(r) for r in first["page_categories"].collect())
    second = web.load_pages(spark, meta, root)
    assert sorted(tuple(r) for r in second["pages"].collect()) == pages
    assert sorted(tuple(r) for r in second["categories"].collect()) == cats
    assert sorted(tuple(r) for r in second["page_categories"].collect()) == bridge
    ids = [p[0] for p in pages]
    assert len(set(ids)) == len(ids)
    names = [c[1] for c in cats]
    assert len(set(names)) == len(names) and len({c[0] for c in cats}) == len(cats)
    raw = read_table(spark, base, "raw_pages").collect()
    first_fetch = {}
    for r in sorted(raw, key=lambda r: (r.created_at, r.page_id)):
        first_fetch.setdefault(r.url, r.page_id)
    assert {p[1] for p in pages} == set(first_fetch)


def test_link_in_degree_matches_python(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    pages = read_table(spark, base, "raw_pages")
    rows = pages.collect()
    sources: dict[str, set] = {}
    for r in rows:
        for _, link in _python_scoped(r.url, r.html_content):
            sources.setdefault(link, set()).add(r.url)
    urls = {r.url for r in rows}
    expected = sorted((link, len(s), link in urls) for link, s in sources.items())
    got = sorted(tuple(r) for r in web.link_in_degree(pages).collect())
    assert got == expected


def test_page_facts_are_handed_on_after_few_pages():
    html = [FULL, None, NO_HEADLINE] * PAGES_AT_ONCE
    parts = list(parsed(iter([pa.array(html[:7]), pa.array(html[7:])]), page_facts, FACTS_TYPE))
    assert max(map(len, parts)) == PAGES_AT_ONCE
    assert [row for part in parts for row in part.to_pylist()] == [page_facts(h) for h in html]


def test_page_words_are_handed_on_after_few_pages():
    html = [FULL, None, TRUNCATED] * PAGES_AT_ONCE
    parts = list(parsed(iter([pa.array(html)]), page_words, pa.list_(pa.string())))
    assert [len(part) for part in parts] == [PAGES_AT_ONCE] * 3
    assert [row for part in parts for row in part.to_pylist()] == [page_words(h) for h in html]


@pytest.mark.parametrize("job", [web.scoped_links, web.unseen_links])
def test_links_parse_each_page_once(spark, capsys, job):
    pages = spark.range(4).select(F.col("id").alias("page_id"), F.lit("https://wiki.example.org/wiki/A").alias("url"),
                                  F.lit(FULL).alias("html_content"))
    job(pages).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
