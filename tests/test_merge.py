"""The ten-row merge, worked by hand, under several partitionings.

The postings, companies and links are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelens.functions.classify import load_rules
from hirelens.operators import merge as mg
from hirelens.operators.conform import conform
from hirelens.plans.feeds import merge_into
from hirelens.sources import tables


def u(n: int) -> str:
    return f"https://a.example/{n}"


def feeds(spark):
    s = tables.FEED_SCHEMAS
    return {
        "rss": spark.createDataFrame([(1, "Acme", "DevOps Engineer", "Remote", "Not specified", u(1))], s["rss"]),
        "json": spark.createDataFrame(
            [(2, "Acme", "Data Engineer", "Remote - US", 100000.0, 200000.0, "", u(2)),
             (3, "Acme", "QA", "Remote", 50000.0, 0.0, "", u(3))], s["json"]),
        "gov": spark.createDataFrame(
            [(4, "Программист 1С", "Бета", 90000.0, 0.0, "Город Москва", "Not specified", u(4)),
             (5, "Водитель", "Бета", 60000.0, 0.0, "Город Москва", "Not specified", u(5))], s["gov"]),
        "card": spark.createDataFrame(
            [(6, "Not specified", "Acme", "Data Engineer", "от 300 000 ₽", "", "", u(6)),
             (7, "Not specified", "", "Backend developer", "до 9 000 000 ₽", "", "", u(7))], s["card"]),
        "anchor": spark.createDataFrame(
            [(8, "Frontend developer", "Гамма", "120 000 ₽", "Russia", "https://www.board-seek.example" + u(4)),
             (9, "Тестировщик", "Гамма", "$2000", "Russia", u(9)),
             (10, "Системный администратор", "Гамма", "от 50 000 до 70 000 ₽", "Russia", u(10))], s["anchor"]),
    }


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_ten_row_merge(spark, sf0001, parts):
    rules = load_rules(tables.read_rules(spark, sf0001))
    conformed = conform({k: v.repartition(parts) for k, v in feeds(spark).items()})
    prepared = mg.prepare(conformed, rules)
    out = mg.finalize(mg.trim_salary_outliers(prepared))
    got = sorted((r["url"], r["specialty"], r["salary_mid"]) for r in out.collect())
    assert got == [(u(10), "SysAdmin", 60000.0), (u(2), "Data Engineer", 150000.0), (u(4), "ERP / 1C / SAP", 90000.0)]
    counts = [r["rows"] for r in mg.stage_counts(conformed, prepared).orderBy("stage_no").collect()]
    assert counts == [10, 9, 8, 7, 6, 5, 4, 3]
    cap = prepared.agg(F.percentile("salary_mid", 0.995)).first()[0]
    assert cap == pytest.approx(8782500.0)


def test_the_stored_merge_counts_its_stages(spark, sf0001, scratch):
    rules = load_rules(tables.read_rules(spark, sf0001))
    conformed = conform(feeds(spark))
    postings, counts = merge_into(conformed, rules, f"{scratch}/postings")
    assert sorted(r["url"] for r in postings.collect()) == [u(10), u(2), u(4)]
    assert list(counts.values()) == [10, 9, 8, 7, 6, 5, 4, 3]
    nothing, counts = merge_into(conformed.filter("seq = 5"), rules, f"{scratch}/postings")
    assert nothing.isEmpty() and list(counts.values()) == [1, 1, 1, 0, 0, 0, 0, 0]
    assert spark.read.parquet(f"{scratch}/postings").count() == 3
