"""Posting versions, refreshed postings, relabelled board and held-out model metrics.

The pages and postings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from hirelens.plans import dashboard, feeds
from hirelens.sources import tables

DAY = dt.datetime(2025, 3, 1)
LINK = "https://job-portal.example/vacancy/1/"


def page(title: str, seq: int, day: int, link: str = LINK) -> tuple:
    body = f"<h1 class='vacancy-card__title'>{title}</h1><div itemprop='description'>Python {seq if 'same' not in title else ''}</div>"
    return seq, "detail", "detail", link, DAY + dt.timedelta(days=day), body


def test_relabelled_counts_have_one_total(spark, sf0001, scratch):
    got = dashboard.relabel_board(spark, sf0001, scratch).agg(F.sum("rows_before"), F.sum("rows_after")).first()
    assert got[0] == got[1] == dashboard.analysis_rows(spark, sf0001).count()
    stored = spark.read.parquet(f"{scratch}/relabelled_board")
    assert stored.columns == tables.BOARD_SCHEMA.names and stored.filter("specialty = 'Other'").count() == 0


def test_a_merge_replaces_the_table_of_the_last_run(spark, sf0001, scratch):
    first = feeds.merge_postings(spark, sf0001, scratch).count()
    assert feeds.merge_postings(spark, sf0001, scratch).count() == first
    assert spark.read.parquet(f"{scratch}/postings").count() == first
