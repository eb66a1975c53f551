"""The command that runs one job and stores its result."""

from __future__ import annotations

import pytest

import run_job
from hirelens.plans import dashboard


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_a_job_is_run_and_stored(spark, sf0001, scratch, fmt):
    assert run_job.main(["top_skills", sf0001, f"{scratch}/out", "--format", fmt])
    stored = spark.read.option("header", True).format(fmt).load(f"{scratch}/out")
    want = dashboard.top_skills(spark, sf0001)
    assert sorted(tuple(map(str, r)) for r in stored.collect()) == sorted(tuple(map(str, r)) for r in want.collect())
