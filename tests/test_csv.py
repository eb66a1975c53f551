"""Headed CSV feeds: BOM, quoted commas and newlines, null-like tokens, junk numbers, missing files.

The rows are made up for the test.
"""

from __future__ import annotations

import os

from hirelens.plans import dashboard, feeds
from hirelens.plans.common import rules_from
from hirelens.sources import sinks, tables
from tests.compare import spark_rows


def test_read_feed_csv(spark, scratch):
    path = os.path.join(scratch, "json_feed.csv")
    text = (
        "\ufeffseq,company,title,location,salary_min,salary_max,skills,link\n"
        '1,"Acme, Inc.","Data Engineer","Remote",100000,abc,"SQL, Spark",https://j.example/1\n'
        '2,NA,"Line one\nline two",N/A,,200000,,https://j.example/2\n'
    )
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    rows = sorted(tables.read_feed(spark, scratch, "json", fmt="csv").collect(), key=lambda r: r["seq"])
    assert rows[0]["company"] == "Acme, Inc." and rows[0]["salary_min"] == 100000.0 and rows[0]["salary_max"] is None
    assert rows[0]["skills"] == "SQL, Spark"
    assert rows[1]["company"] is None and rows[1]["location"] is None and rows[1]["title"] == "Line one\nline two"
    assert rows[1]["salary_min"] is None and rows[1]["salary_max"] == 200000.0


def test_missing_feed_is_empty(spark, scratch):
    df = tables.read_feed(spark, scratch, "rss")
    assert df.count() == 0 and df.schema == tables.FEED_SCHEMAS["rss"]


def test_write_table_csv_round_trip_and_empty(spark, scratch):
    df = spark.createDataFrame([(1, " padded ", "a, b")], "seq long, title string, skills string")
    out = os.path.join(scratch, "out_csv")
    assert sinks.write_table(df, out, fmt="csv")
    back = spark.read.option("header", True).option("escape", '"').csv(out).collect()
    assert back[0]["title"] == " padded " and back[0]["skills"] == "a, b"
    assert not sinks.write_table(df.limit(0), os.path.join(scratch, "nothing"))
    assert not os.path.exists(os.path.join(scratch, "nothing"))


def test_scraper_csv_is_read_by_its_headers_in_file_order(spark, scratch):
    path = os.path.join(scratch, "detail_feed.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\ufeffCompany,Title,Salary_Min,Link\n")
        f.writelines(f'"Co ""{i}""", padded {i},{i}000,https://j.example/{i}\n' for i in (5, 3, 9))
    rows = sorted(tables.read_feed(spark, scratch, "detail", fmt="csv").collect(), key=lambda r: r["seq"])
    assert [(r["company"], r["title"], r["salary_min"], r["region"]) for r in rows] == [
        (f'Co "{i}"', f" padded {i}", i * 1000.0, None) for i in (5, 3, 9)
    ]


def test_empty_and_foreign_csv_files_count_as_no_rows(spark, scratch):
    for name, text in (("rss", ""), ("card", "a;b\n1;2\n")):
        with open(os.path.join(scratch, f"{name}_feed.csv"), "w", encoding="utf-8") as f:
            f.write(text)
        assert tables.read_feed(spark, scratch, name, fmt="csv").count() == 0


def test_csv_merge_equals_the_merge_of_stored_feeds(spark, sf0001, scratch):
    for source, feed in tables.read_feeds(spark, sf0001).items():
        rows = feed.orderBy("seq").drop("seq")
        sinks.write_table(rows.toDF(*[c.title() for c in rows.columns]), f"{scratch}/{source}_feed.csv", "csv")
    got = feeds.merge_csv_feeds(spark, scratch, rules_from(spark, sf0001), f"{scratch}/postings.csv")
    want = feeds.merged_postings(spark, sf0001)
    columns = ["url", "title", "salary_mid", "skills", "specialty", "published_at"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))


def test_the_dashboard_reads_what_the_merge_stored_in_either_format(spark, sf0001, scratch):
    want = spark_rows(dashboard.dashboard_from_feeds(spark, sf0001, lo=50_000, out_dir=scratch))
    assert spark_rows(dashboard.dashboard_from_feeds(spark, sf0001, lo=50_000, fmt="csv", out_dir=scratch)) == want and len(want[1]) > 50
    # No feeds, but postings of the run before in the same place.
    assert dashboard.dashboard_from_feeds(spark, f"{scratch}/none", out_dir=scratch).count() == 0
