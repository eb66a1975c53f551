"""Every job with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from hirelens.plans import  feeds, feeds_sql
from tests.compare import assert_same, duck


def test_merge_matches_reference_sql(spark, sf001):
    df = feeds.merged_postings(spark, sf001)
    assert_same(df, duck(sf001), feeds_sql.MERGE_POSTINGS_SQL)
