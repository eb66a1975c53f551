"""Extractor round trips: payloads rendered from known rows come back as those rows.

All postings, companies and pages here are made up for the tests, including
the deliberately broken bodies.
"""

from __future__ import annotations

import datetime as dt
import html
import json

import pytest

from hirelens.functions.classify import load_rules
from hirelens.operators import extract as X
from hirelens.sources import tables

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def payloads(spark, rows):
    data = [(seq, src, kind, url, T0 + dt.timedelta(hours=seq), body) for seq, src, kind, url, body in rows]
    return spark.createDataFrame(data, tables.PAYLOAD_SCHEMA)


@pytest.fixture(scope="module")
def rules(spark, sf0001):
    return load_rules(tables.read_rules(spark, sf0001))


def rss(items):
    body = "".join(
        f"<item><title>{html.escape(t)}</title><link>{html.escape(link)}</link><pubDate>x</pubDate></item>" for t, link in items
    )
    return f'<?xml version="1.0"?><rss version="2.0"><channel><title>Jobs</title>{body}</channel></rss>'


def test_rss_round_trip(spark):
    p = payloads(spark, [
        (1, "rss", "rss", "u", rss([("Acme: Lead: Data", "https://r.example/1"), ("NoColon Title", "https://r.example/2")])),
        (2, "rss", "rss", "u", rss([("Beta: Dev", "https://r.example/1")])),
        (3, "rss", "rss", "u", "<rss><channel><item><title>broken"),
        (4, "rss", "rss", "u", ""),
    ])
    got = sorted((r["seq"], r["pos"], r["company"], r["title"], r["link"]) for r in X.extract_rss(p).collect())
    assert got == [(1, 0, "Acme", "Lead: Data", "https://r.example/1"), (1, 1, "Not specified", "NoColon Title", "https://r.example/2")]


def test_json_array_defaults_only_for_absent_keys(spark):
    elems = [
        {"legal": "notice"},
        {"company": "A", "position": "Dev One", "location": "EMEA", "salary_min": 10, "salary_max": 20, "tags": ["Go", "SQL"], "url": "https://j.example/1"},
        {"position": "Dev Two", "url": "https://j.example/2"},
        {"company": None, "position": "Dev Three", "location": None, "salary_min": None, "tags": None, "url": "https://j.example/3"},
        {"company": "D", "position": None, "url": "https://j.example/4"},
    ]
    p = payloads(spark, [(1, "json", "json", "u", json.dumps(elems)), (2, "json", "json", "u", '{"not": "an array"}'), (3, "json", "json", "u", "[{")])
    got = {r["link"]: r for r in X.extract_json(p).collect()}
    assert set(got) == {"https://j.example/1", "https://j.example/2", "https://j.example/3"}
    one, two, three = got["https://j.example/1"], got["https://j.example/2"], got["https://j.example/3"]
    assert (one["pos"], one["skills"], one["salary_min"], one["salary_max"]) == (1, "Go, SQL", 10.0, 20.0)
    assert (two["company"], two["location"], two["salary_min"], two["skills"]) == ("Not specified", "Remote", 0.0, "")
    assert (three["company"], three["location"], three["salary_min"], three["salary_max"], three["skills"]) == (None, None, None, 0.0, "")


def test_gov_nested_keeps_it_postings(spark, rules):
    body = json.dumps({"results": {"vacancies": [
        {"vacancy": {"job-name": "Python Developer", "company": {"name": "A"}, "salary_min": 100, "region": {"name": "Москва,"},
                     "vac_url": "https://g.example/1", "requirement": {"qualification": "SQL"}}},
        {"vacancy": {"job-name": "Водитель", "company": {"name": "B"}, "vac_url": "https://g.example/2"}},
        {"vacancy": {"job-name": "Java Developer", "company": None}},
    ]}})
    p = payloads(spark, [(1, "gov", "gov", "u", body), (2, "gov", "gov", "u", '{"results": {}}')])
    got = sorted((r["pos"], r["title"], r["company"], r["salary_min"], r["salary_max"], r["region"], r["skills_req"], r["link"]) for r in X.extract_gov(p, rules).collect())
    assert got == [
        (0, "Python Developer", "A", 100.0, 0.0, "Москва,", "SQL", "https://g.example/1"),
        (2, "Java Developer", "Not specified", 0.0, 0.0, "Not specified", "Not specified", "No link"),
    ]


def card(title, href, company, salary, date, meta, skills):
    a = f'<a href="{href}">{title}</a>' if href else ""
    spans = "".join(f'<span class="preserve-line">{m}</span>' for m in meta)
    sk = "".join(f'<span class="preserve-line">{s}</span>' for s in skills)
    return (
        f'<div class="vacancy-card"><div class="vacancy-card__title">{a}</div>'
        f'<div class="vacancy-card__company-title"><a>{company}</a></div><div class="basic-salary">{salary}</div>'
        f'<time class="basic-date" datetime="{date}">x</time><div class="vacancy-card__meta">{spans}</div>'
        f'<div class="vacancy-card__skills">{sk}</div></div>'
    )


def test_cards_round_trip(spark):
    page = "<html><body><p>noise<br><script>var x = '<div>';</script>" + card(
        "Data Engineer", "/vacancies/1", "Acme", "от 100 000 ₽", "2026-03-01T01:30:00+03:00", ["Москва,", " "], ["SQL", " ", "Spark"]
    ) + card("No Link Job", None, "Beta", "Not specified", "", [], []) + "</body>"
    p = payloads(spark, [(5, "card", "cards", "u", page), (6, "card", "cards", "u", "<div class='vacancy-card'><div")])
    got = sorted((r["pos"], r["title"], r["link"], r["company"], r["salary"], r["date"], r["meta_info"], r["skills"]) for r in X.extract_cards(p).collect())
    assert got[0] == (0, "Data Engineer", "https://dev-career.example/vacancies/1", "Acme", "от 100 000 ₽", "2026-03-01T01:30:00+03:00", "Москва,", "SQL, Spark")
    assert got[1][1:3] == ("Not specified", "No link")


def test_anchors_fold_segments(spark):
    page = (
        '<div class="f"><a href="/vakansii/a.html">Python Developer</a><span>от 100 000 ₽ | Acme Corp</span></div>'
        '<a href="/vakansii/orphan.html">No div</a>'
        '<div><a href="https://other.example/x/vakansii/b.html">Analyst</a> Beta Group | до 50 000</div>'
        '<div><a href="/elsewhere/c.html">Not a posting</a></div>'
    )
    p = payloads(spark, [(1, "anchor", "anchors", "u", page)])
    got = sorted((r["title"], r["company"], r["salary"], r["link"]) for r in X.extract_anchors(p).collect())
    assert got == [
        ("Analyst", "Beta Group", "до 50 000", "https://www.board-seek.examplehttps://other.example/x/vakansii/b.html"),
        ("Python Developer", "Acme Corp", "от 100 000 ₽", "https://www.board-seek.example/vakansii/a.html"),
    ]


def detail(title, company, city, salary, lo, hi, skills, description):
    sk = "".join(f'<li class="vacancy-card__skills-item">{s}</li>' for s in skills)
    return (
        f'<html><body><div class="vacancy-card"><h1 class="vacancy-card__title">{title}</h1>'
        f'<div class="vacancy-card__salary">{salary}</div><span itemprop="baseSalary">'
        f'<meta itemprop="minValue" content="{lo}"><meta itemprop="maxValue" content="{hi}"></span>'
        f'<a itemprop="legalName">{company}</a><span class="vacancy-requirements__city">{city}</span>'
        f'<div itemprop="description"><p>{description}</p></div><ul>{sk}</ul></div></body></html>'
    )


def test_detail_pages(spark, rules):
    p = payloads(spark, [
        (1, "detail", "detail", "https://job-portal.example/vacancy/1/", detail("Python Developer", "Acme", "Москва,", "от 100\u00a0000 ₽", "100000.7", "junk", ["SQL", "Go"], "text")),
        (2, "detail", "detail", "https://job-portal.example/vacancy/2/", detail("Водитель", "B", "X", "", "1", "2", [], "drive")),
        (3, "detail", "detail", "https://job-portal.example/vacancy/3/", "<html><h1 class='vacancy-card__title'>  </h1>"),
        (4, "detail", "detail", "https://job-portal.example/vacancy/4/", "<div class='vacancy-card__title'>Backend engineer</div><div itemprop='description'>" + "x" * 900 + "</div>"),
        (5, "detail", "detail", "https://job-portal.example/vacancy/1/", detail("Python Developer", "Acme", "Москва,", "newer", "1", "2", ["SQL"], "t")),
    ])
    got = {r["link"]: r for r in X.extract_detail(p, rules).collect()}
    assert set(got) == {"https://job-portal.example/vacancy/1/", "https://job-portal.example/vacancy/4/"}
    one = got["https://job-portal.example/vacancy/1/"]
    assert (one["seq"], one["company"], one["region"], one["salary_min"], one["salary_max"], one["skills_req"], one["salary_text"]) == (
        1, "Acme", "Москва,", 100000.0, 0.0, "SQL, Go", "от 100 000 ₽")
    four = got["https://job-portal.example/vacancy/4/"]
    assert (four["company"], four["region"], four["salary_text"], len(four["skills_req"])) == ("Not specified", "Russia", "Not specified", 500)


def test_listing_links_first_seen_order(spark):
    p = payloads(spark, [(1, "detail", "listing", "u", "/vacancy/7/ /vacancy/3/ /vacancy/7/ /vacancy/9")])
    got = [(r["url"], r["pos"]) for r in X.listing_links(p).orderBy("pos").collect()]
    assert got == [("https://job-portal.example/vacancy/7/", 0), ("https://job-portal.example/vacancy/3/", 1)]


def test_unreadable_and_odd_pages(spark):
    card = '<div class="vacancy-card"><time class="basic-date" datetime=""></time><div class="vacancy-card__meta"><a> </a></div></div>'
    got = X.extract_cards(payloads(spark, [(1, "card", "cards", "u", "<![foo["), (2, "card", "cards", "u", card)])).collect()
    assert [(r["seq"], r["date"], r["meta_info"]) for r in got] == [(2, "", "Not specified")]
    anchors = '<a href="/vakansii/1">Lost</a><div><a href="/vakansii/2">Senior <b>Dev</b> a < b</a></div>'
    got = X.extract_anchors(payloads(spark, [(1, "anchor", "anchors", "u", "<![foo["), (2, "anchor", "anchors", "u", anchors)])).collect()
    assert [(r["pos"], r["title"]) for r in got] == [(1, "Senior Dev a < b")]


def test_broken_rss_is_counted(spark):
    good = "<rss><channel><item><title>A: b</title><link>l</link></item></channel></rss>"
    bodies = ["<rss><channel><item>", "no xml", "", good]
    r = X.unparsable(payloads(spark, [(i, "rss", "rss", "u", b) for i, b in enumerate(bodies)])).collect()[0]
    assert (r["unparsable"], r["payloads"]) == (3, 4)


def test_pages_are_parsed_a_few_at_a_time(spark, monkeypatch):
    most = spark.sparkContext.accumulator(0)
    parse = X._cards

    def watched(pages):
        def seen():
            for batch in pages:
                most.add(len(batch) > 64)
                yield batch
        yield from parse(seen())

    monkeypatch.setattr(X, "_cards", watched)
    # Made-up listing pages, all in one partition.
    card = '<div class="vacancy-card"><div class="vacancy-card__title"><a href="/v/{}">Go developer</a></div></div>'
    pages = payloads(spark, [(i, "card", "cards", "u", card.format(i)) for i in range(1500)]).coalesce(1)
    monkeypatch.setattr(X, "spread", lambda df: df)
    assert X.extract_cards(pages).count() == 1500
    assert most.value == 0
