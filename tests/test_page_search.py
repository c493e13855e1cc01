"""Page importance and the word index, on small pages made up for these tests."""

import datetime as dt
import math

import numpy as np
import pytest

from tidewater.functions.html import page_facts
from tidewater.plans import deposits, page_search, sessions

WIKI = "https://wiki.example.org/wiki/"


def page(number, name, links=(), text=""):
    anchors = "".join(f'<a href="/wiki/{x}">.</a>' for x in links)
    html = f'<html><div id="mw-content-text">{text}</div>{anchors}</html>'
    return number, WIKI + name, html, dt.datetime(2024, 1, 1, 0, number)


@pytest.fixture
def pages(spark):
    def build(*rows):
        return spark.createDataFrame(
            rows, "page_id long, url string, html_content string, created_at timestamp_ntz")
    return build


def test_rank_solves_the_equation(pages, tmp_path):
    links = {"A": "BCB", "B": "C", "C": "AC", "D": "CXA", "E": ""}
    rows = [page(9 + i, name, to) for i, (name, to) in enumerate(links.items())]
    older = page(1, "E", "A")  # replaced by the later fetch, which has no links
    found = {r.url[-1]: r for r in page_search.page_rank(pages(older, *rows), str(tmp_path)).collect()}
    names = list(links)
    chance = np.full((5, 5), 0.2)  # from E, which has no links, to all pages
    for i, to in enumerate(links.values()):
        targets = sorted(set(to) & set(names) - {names[i]})
        if targets:
            chance[:, i] = [(n in targets) / len(targets) for n in names]
    exact = np.linalg.solve(np.eye(5) - 0.85 * chance, np.full(5, 0.15 / 5))
    assert [found[n].rank for n in names] == pytest.approx(exact, rel=1e-3)
    assert [found[n].out_links for n in names] == [2, 1, 1, 2, 0]


def test_word_index(pages, tmp_path):
    found = page_search.page_search_index(
        pages(page(1, "A", text="Tea, tea and TEA"), page(2, "B", text="Tea"), page(3, "C")),
        str(tmp_path))
    assert {(r.url[-1], r.term): (r.frequency, r.pages, round(r.weight, 9)) for r in found.collect()} == {
        ("A", "tea"): (3, 2, 0.0), ("A", "and"): (1, 1, round(math.log(2), 9)), ("B", "tea"): (1, 2, 0.0)}


@pytest.mark.parametrize("end", ["", "<!-- never closed <b>at all</b>", '<a href="cut', "</di"])
def test_cut_markup_has_no_words(end):
    assert page_facts(f'<div id="mw-content-text">two words {end}')["word_count"] == 2


def test_sessions_run_past_midnight(spark):
    def at(day, hour, minute):
        return dt.datetime(2024, 5, day, hour, minute)

    plays = spark.createDataFrame([
        (1, "a", at(1, 23, 10), 5), (1, "b", at(1, 23, 40), None), (1, "a", at(2, 0, 10), 7),
        (1, "a", at(2, 0, 10), 7), (1, "c", at(2, 0, 41), None), (2, "a", at(1, 23, 50), 1),
    ], "user_id long, track_id string, listen_time timestamp_ntz, listened_ms long")
    found = sessions.listening_sessions(plays).orderBy("user_id", "session_start").collect()
    assert [tuple(r) for r in found] == [
        (1, at(1, 23, 10), at(2, 0, 10), 3, 2, 12), (1, at(2, 0, 41), at(2, 0, 41), 1, 1, None),
        (2, at(1, 23, 50), at(1, 23, 50), 1, 1, 1)]


def test_deposits_are_told_from_the_telling_attribute(spark):
    rows = [(i, 20 + i % 50, None if i % 7 == 0 else "clerk", "primary", i % 11, (i * 37) % 600, 1,
             "yes" if (i * 37) % 600 > 300 else "no") for i in range(1000)]
    rows.append((1005, None, "never seen before", None, None, None, None, "no"))
    bank = spark.createDataFrame(rows, "client_id long, age int, job string, education string, "
                                       "balance long, duration int, campaign int, deposit string")
    scored, ranking = deposits.deposit_predictors(bank)
    found = scored.collect()
    assert len(found) == 201
    assert sum(r.prediction == r.deposit for r in found) > 180
    assert ranking.count() == 6 and ranking.first().attribute == "duration"
