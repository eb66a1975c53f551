"""Hand-worked cases for every cleaning, salary, classification and deduplication rule.

All titles, salary texts, links and companies here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelens.functions import fields as fld
from hirelens.functions import salary as sal
from hirelens.functions.classify import label_of, load_rules, match_text, title_text
from hirelens.operators.dedup import dedup_two_pass, upsert_last
from hirelens.operators.merge import trim_salary_outliers
from hirelens.sources import tables

NBSP, NNBSP = "\u00a0", "\u202f"

SALARY_TEXTS = [
    ("от 100 000 до 150 000 ₽", True, 125000.0),
    ("до 80 000 руб.", True, 80000.0),
    (f"до 80{NBSP}000 руб.", True, 80000.0),
    (f"до 80{NNBSP}000 руб.", True, 80000.0),
    ("от 1500 до 2000 $", True, 1500.0),
    ("$2000", True, None),
    ("500 в час, 2024", True, None),
    ("100 000 200 000", True, 100000200000.0),
    ("300-500", False, 400.0),
    ("$100,000", False, 100.0),
    ("по договорённости, от 50 000", False, 50000.0),
    ("Not specified", False, None),
    ("", False, None),
    (None, False, None),
]


def test_salary_text_gate_and_amount(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in SALARY_TEXTS], "t string")
    got = df.select(
        sal.has_salary(F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("t")).alias("g"),
        sal.amount_from_text(F.col("t")).alias("a"),
    ).collect()
    for (text, gate, amount), row in zip(SALARY_TEXTS, got):
        assert row["g"] == gate, text
        assert row["a"] == amount, text


BOUNDS = [
    (100000.0, 200000.0, 150000.0, "100000 – 200000"),
    (200000.0, 100000.0, 150000.0, "200000 – 100000"),
    (90000.0, 0.0, 90000.0, "from 90000"),
    (None, 70000.0, 70000.0, "to 70000"),
    (1000.9, None, 1000.9, "from 1000"),
    (0.0, 0.0, None, "Not specified"),
    (-5000.0, 0.0, None, "from -5000"),
]


def test_midpoint_and_synthesised_text(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in BOUNDS], "lo double, hi double")
    got = df.select(
        sal.midpoint(F.col("lo"), F.col("hi")).alias("m"), sal.salary_text_from_bounds(F.col("lo"), F.col("hi")).alias("t")
    ).collect()
    for (_, _, mid, text), row in zip(BOUNDS, got):
        assert row["m"] == mid
        assert row["t"] == text


def test_negative_bound_passes_gate_through_its_text(spark):
    df = spark.createDataFrame([(-5000.0, 0.0)], "lo double, hi double")
    t = sal.salary_text_from_bounds(F.col("lo"), F.col("hi"))
    row = df.select(sal.has_salary(F.col("lo"), F.col("hi"), t).alias("g"), sal.amount_from_text(t).alias("a")).first()
    assert row["g"] is True and row["a"] == 5000.0


def test_nan_bound_is_absent(spark):
    df = spark.createDataFrame([(float("nan"), 50000.0)], "lo double, hi double")
    row = df.select(sal.midpoint(sal.coerce_bound(F.col("lo")), sal.coerce_bound(F.col("hi"))).alias("m")).first()
    assert row["m"] == 50000.0


@pytest.fixture(scope="module")
def rules(spark, sf0001):
    return load_rules(tables.read_rules(spark, sf0001))


CLASSIFIER = [
    ("Lead Full Stack Developer (UI/UX)", "", "Full Stack"),
    ("Python Developer", "Django, Docker", "DevOps / SRE"),
    ("Golang developer", "", "Backend"),
    ("Программист 1С", "", "ERP / 1C / SAP"),
    ("Community Manager", "", "Game Development"),
    ("CI/CD", "", "Other"),
    ("Head of Experience Design", "", "Other"),
    ("a", None, "Other"),
    (None, None, "Other"),
]


def test_classifier_first_rule_wins(spark, rules):
    df = spark.createDataFrame([(t, s) for t, s, _ in CLASSIFIER], "title string, skills string")
    got = df.select(label_of(match_text(F.col("title"), F.col("skills")), rules).alias("l")).collect()
    assert [r["l"] for r in got] == [x for _, _, x in CLASSIFIER]


def test_title_labelling_keeps_separators(spark, rules):
    df = spark.createDataFrame([("CI/CD",), ("  Golang   developer ",)], "title string")
    got = [r["l"] for r in df.select(label_of(title_text(F.col("title")), rules).alias("l")).collect()]
    assert got == ["DevOps / SRE", "Backend"]


def test_match_text_normalisation(spark):
    df = spark.createDataFrame([("Dev‑Ops — Lead", "SQL;  Python|Go / Rust")], "t string, s string")
    assert df.select(match_text(F.col("t"), F.col("s"))).first()[0] == " dev-ops - lead sql python go rust "


def test_skill_tokens(spark):
    df = spark.createDataFrame([("Python, Go; CI/CD, Remote, power  bi, python",), (None,)], "skills string")
    got = [r[0] for r in df.select(fld.skill_tokens(F.col("skills"))).collect()]
    assert got == [["python", "power bi", "python"], []]


def test_day_keeps_local_date(spark):
    df = spark.createDataFrame([("2026-03-01T01:30:00+03:00",), ("Not specified",), ("2026-02-30T00:00:00",), ("вчера",)], "d string")
    got = [r[0] for r in df.select(fld.day_from_text(F.col("d"))).collect()]
    assert [str(x) if x else None for x in got] == ["2026-03-01", None, None, None]


def test_repair_url(spark):
    rows = [
        (" https://www.board-seek.examplehttps://open-work.example/vacancy/1 ",),
        ("HTTPS://BOARD-SEEK.EXAMPLEhttps://x.example/a",),
        ("https://www.board-seek.example/vakansii/a.html/",),
        ("No link",),
        (None,),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "u string").select(fld.repair_url(F.col("u"))).collect()]
    assert got == [
        "https://open-work.example/vacancy/1", "https://x.example/a",
        "https://www.board-seek.example/vakansii/a.html/", "No link", "",
    ]


def test_clean_dimensions_defaults(spark):
    rows = [(" A ", None, " nan "), ("B", "  ", "NONE"), ("C", "Not specified", "Not specified")]
    df = spark.createDataFrame(rows, "t string, c string, l string")
    got = df.select(fld.clean_title("t"), fld.clean_company(F.col("c")), fld.clean_location(F.col("l"))).collect()
    assert [tuple(r) for r in got] == [("A", "Unknown", "Unknown"), ("B", "Unknown", "Unknown"), ("C", "Not specified", "Not specified")]


def test_combine_skills_skips_placeholders(spark):
    rows = [(" Go ", "Не указано"), ("nan", " SQL "), (None, None), ("A", "B")]
    got = [r[0] for r in spark.createDataFrame(rows, "s string, r string").select(fld.combine_skills(F.col("s"), F.col("r"))).collect()]
    assert got == ["Go", "SQL", "", "A | B"]


def test_outlier_cap(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "salary_mid double")
    kept = sorted((r[0] for r in trim_salary_outliers(df).collect()), key=lambda x: (x is None, x))
    assert kept == [1.0, 2.0, 3.0, None]


def test_dedup_two_pass_is_sequential(spark):
    rows = [("u1", "A", "X", 0, 1), ("u1", "B", "X", 0, 2), ("u2", "B", "X", 0, 3), ("u3", "A", "X", 0, 4)]
    df = spark.createDataFrame(rows, "url string, title string, company string, source_rank int, seq long")
    assert sorted(r["seq"] for r in dedup_two_pass(df).collect()) == [1, 3]


def test_upsert_is_idempotent(spark):
    stored = spark.createDataFrame([("u1", "old", 1), ("u2", "old", 2)], "link string, v string, seq long")
    batch = spark.createDataFrame([("u2", "new", 3), ("u3", "new", 4)], "link string, v string, seq long")
    once = upsert_last(stored, batch)
    twice = upsert_last(once, batch)
    want = [("u1", "old"), ("u2", "new"), ("u3", "new")]
    assert sorted((r["link"], r["v"]) for r in once.collect()) == want
    assert sorted((r["link"], r["v"]) for r in twice.collect()) == want


def test_generated_classifier_equals_lambda_form(spark, sf001, rules):
    from hirelens.functions.classify import label_projection
    from hirelens.operators.merge import with_skills
    from hirelens.plans.common import conformed_feeds

    df = with_skills(conformed_feeds(spark, sf001)).withColumn("_mt", match_text(F.col("title"), F.col("skills")))
    diff = df.filter(label_of(F.col("_mt"), rules) != label_projection(F.col("_mt"), rules)).count()
    assert diff == 0
