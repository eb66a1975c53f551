"""The merged postings, kept current while new feed rows arrive.

Three tables below ``state_dir`` grow by one folder per batch: the classified
and priced ``rows`` that arrived, their ``pay`` histogram, and the ``changes``
of the postings.  A batch works only on the urls and title-company pairs that
its rows touch, and on those whose pay lies between the old and the new cap.
It reads earlier batches only, so repeating it after a stop gives the same
folders.  The postings are the latest change of each pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.classify import Rule
from hirelens.operators import merge as mg
from hirelens.operators.conform import conform
from hirelens.operators.dedup import keep_first
from hirelens.plans.common import prepared_stage
from hirelens.sources import tables
from hirelens.streaming.landing import _run, _write_batch

ORDER = ["source_rank", "seq"]
PAIR = ["title", "company"]
POSTING = (
    "source string, source_rank int, seq long, title string, company string, location string, salary_min double, salary_max double, "
    "salary_mid double, salary_text string, skills string, specialty string, published_at date, url string"
)
CHANGE = f"title string, company string, posting struct<{POSTING}>"


def feed_streams(spark: SparkSession, feeds_dir: str, files_per_batch: int | None = None) -> dict[str, DataFrame]:
    """Each board's feed as a stream: ``{source}_feed.parquet``, one file or a folder that more files land in."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return {s: reader.schema(schema).parquet(f"{feeds_dir.rstrip('/')}/{s}_feed{{.parquet}}") for s, schema in tables.FEED_SCHEMAS.items()}


def _before(spark: SparkSession, path: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """What all batches before ``batch_id`` wrote, or all there are."""
    folders = tables.read_table(spark, path, tables.T._parse_datatype_string(f"{schema}, batch_id long"))
    return folders if batch_id is None else folders.filter(F.col("batch_id") < batch_id)


def _cap(histogram: DataFrame, p: float = 0.995) -> Column:
    """The percentile of all values that a histogram of ``salary_mid`` and ``rows`` counts."""
    return histogram.agg(F.percentile("salary_mid", F.lit(p), F.col("rows"))).scalar()


def _touched(rows: DataFrame, keys: DataFrame, by: Sequence[str]) -> DataFrame:
    return rows.join(keys.select(*by).distinct(), list(by), "left_semi")


def update_postings(spark: SparkSession, arrived: DataFrame, batch_id: int, state_dir: str, rules: Sequence[Rule]) -> None:
    """Bring the postings up to date with conformed feed rows that arrived; rows known by source and seq count once."""
    known = _before(spark, f"{state_dir}/rows", POSTING, batch_id).drop("batch_id")
    priced = prepared_stage(arrived, list(rules)).filter("salary_mid is not null").select(*mg.POSTINGS_COLUMNS)
    _write_batch(keep_first(priced, ORDER, ["url"]).join(known, ORDER, "left_anti"), f"{state_dir}/rows", batch_id)
    new = spark.read.schema(POSTING).parquet(f"{state_dir}/rows/batch_id={batch_id}")
    _write_batch(new.groupBy("salary_mid").agg(F.count(F.lit(1)).alias("rows")), f"{state_dir}/pay", batch_id)

    pay = _before(spark, f"{state_dir}/pay", "salary_mid double, rows long", batch_id + 1)
    old_cap, cap = _cap(pay.filter(F.col("batch_id") < batch_id)), _cap(pay)
    every = known.unionByName(new)
    # Rows that the moving cap takes out or lets back in.  Without an earlier cap there are no earlier rows.
    moved = known.filter((F.col("salary_mid") > F.least(old_cap, cap)) & (F.col("salary_mid") <= F.greatest(old_cap, cap)))
    pairs = _touched(every, new.select("url").union(moved.select("url")), ["url"]).select(*PAIR).distinct()
    rivals = _touched(every, _touched(every, pairs, PAIR), ["url"]).filter(F.col("salary_mid") <= cap)
    first = keep_first(_touched(keep_first(rivals, ["url"], ORDER), pairs, PAIR), PAIR, ORDER)
    # A pair that lost its last posting is written without one.
    posting = first.select(*PAIR, F.struct(*mg.POSTINGS_COLUMNS).alias("posting"))
    _write_batch(pairs.join(posting, PAIR, "left"), f"{state_dir}/changes", batch_id)


def current_postings(spark: SparkSession, state_dir: str) -> DataFrame:
    """The postings as of the last finished batch."""
    changes = _before(spark, f"{state_dir}/changes", CHANGE)
    latest = keep_first(changes, PAIR, ["batch_id"], descending=True)
    return latest.filter("posting is not null").select("posting.*")


def follow_feeds(
    spark: SparkSession, feeds_dir: str, state_dir: str, rules: Sequence[Rule], files_per_batch: int | None = None
) -> DataFrame:
    """Work through all feed rows that landed since the last run, and return the current postings."""
    arrived = conform(feed_streams(spark, feeds_dir, files_per_batch))
    _run(arrived, f"{state_dir}/checkpoint", lambda batch, batch_id: update_postings(spark, batch, batch_id, state_dir, rules))
    return current_postings(spark, state_dir)
