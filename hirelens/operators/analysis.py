"""Dashboard analytics over stored postings.

Every result is a small aggregate: only group keys and statistics leave the
executors.  Quantiles are exact (linear interpolation between closest ranks,
position ``p * (n - 1)``); the ``percentile`` aggregate merges value counts
map-side, so its memory follows the number of distinct salaries per group,
not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import fields as fld
from hirelens.functions.salary import coerce_bound, midpoint
from hirelens.operators.joins import lookup_dimension
from hirelens.operators.ranking import global_rank

TOP_GROUPS = 12
TOP_SKILLS = 15
QUARTILES = (0.25, 0.5, 0.75)


def translate_location(df: DataFrame, locations: DataFrame, col: str = "location", out: str = "loc_en") -> DataFrame:
    """Add ``out``: the dictionary name for an exact key match, else the value unchanged."""
    names = locations.groupBy("raw").agg(F.min("name").alias("_name"))
    joined = lookup_dimension(df, names, F.col(col), "raw")
    return joined.withColumn(out, F.coalesce(F.col("_name"), F.col(col))).drop("raw", "_name")


def repaired_board(board: DataFrame, locations: DataFrame) -> DataFrame:
    """Stored postings repaired for analysis, rows without a midpoint included.

    A stored midpoint is kept; a missing one is refilled from the bounds (no
    fallback to text).  Specialty and location get their defaults and
    locations are translated.
    """
    lo_b, hi_b = coerce_bound(F.col("salary_min")), coerce_bound(F.col("salary_max"))
    df = board.withColumns({
        "salary_mid": F.coalesce(coerce_bound(F.col("salary_mid")), midpoint(lo_b, hi_b)),
        "specialty": fld.clean_specialty(F.col("specialty")),
        "location": fld.clean_location(F.col("location")),
        "skills": F.coalesce(F.col("skills"), F.lit("")),
    })
    return translate_location(df, locations)


def analysis_rows(
    board: DataFrame,
    locations: DataFrame,
    specialties: Sequence[str] = (),
    lo: float | None = None,
    hi: float | None = None,
) -> DataFrame:
    """Repaired postings with a midpoint, under one dashboard selection.

    The selection is chosen specialties and an inclusive salary range; an
    empty choice means all.
    """
    df = repaired_board(board, locations).filter(F.col("salary_mid").isNotNull())
    return filter_selection(df, specialties, lo, hi)


def filter_selection(df: DataFrame, specialties: Sequence[str] = (), lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Chosen specialties and an inclusive salary range; an empty choice means all."""
    if specialties:
        df = df.filter(F.col("specialty").isin(*specialties))
    if lo is not None:
        df = df.filter(F.col("salary_mid") >= lo)
    if hi is not None:
        df = df.filter(F.col("salary_mid") <= hi)
    return df


def quantiles(col: str = "salary_mid", ps: Sequence[float] = QUARTILES) -> Column:
    return F.percentile(F.col(col), F.array(*[F.lit(p) for p in ps]))


def ranked(df: DataFrame, order: Sequence[Column], k: int | None, rank_type: str = "int") -> DataFrame:
    """Keep the first ``k`` rows by ``order`` and number them from 1.

    The limit runs as a top-k before the numbering, so the single ordered
    window sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k) if k is not None else df
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(rank_type))


def top_groups(df: DataFrame, key: str, k: int = TOP_GROUPS) -> DataFrame:
    """The ``k`` keys with most rows, ties by key ascending: (key, count, rank)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return ranked(counts, [F.col("count").desc(), F.col(key).asc()], k)


def restrict_to_top(df: DataFrame, key: str, k: int = TOP_GROUPS) -> DataFrame:
    """Rows whose key is among the ``k`` most frequent (a broadcast semi join of k keys)."""
    keys = top_groups(df, key, k).select(key)
    return df.join(F.broadcast(keys), on=key, how="left_semi")


def five_numbers(df: DataFrame, key: str) -> DataFrame:
    """Min, quartiles and max of the salary per key; whiskers are true extremes."""
    q = df.groupBy(key).agg(
        F.min("salary_mid").alias("min"), quantiles().alias("_q"), F.max("salary_mid").alias("max")
    )
    return q.select(
        key, "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max"
    )


def salary_box(df: DataFrame, key: str, k: int = TOP_GROUPS) -> DataFrame:
    return five_numbers(restrict_to_top(df, key, k), key)


def median_by_top(df: DataFrame, key: str, k: int = TOP_GROUPS) -> DataFrame:
    """Median salary of the ``k`` busiest keys, ranked from lowest median."""
    med = restrict_to_top(df, key, k).groupBy(key).agg(F.median("salary_mid").alias("median"))
    return ranked(med, [F.col("median").asc(), F.col(key).asc()], None)


def best_paid(df: DataFrame, key: str = "specialty", k: int = TOP_GROUPS, with_rows: bool = False) -> DataFrame:
    """The ``k`` keys with the highest median, presented from lowest to highest."""
    aggs = [F.median("salary_mid").alias("median")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("postings"))
    med = df.groupBy(key).agg(*aggs)
    top = med.orderBy(F.col("median").desc(), F.col(key).asc()).limit(k)
    return ranked(top, [F.col("median").asc(), F.col(key).asc()], None)


def summary_kpis(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.median("salary_mid").alias("median_salary"),
        F.count_distinct("specialty").alias("specialties"),
        F.count_distinct("loc_en").alias("locations"),
    )


def filter_domain(df: DataFrame) -> DataFrame:
    """Distinct specialties in binary order with the overall salary range."""
    spec = df.select("specialty").distinct()
    bounds = df.agg(F.min("salary_mid").alias("lo"), F.max("salary_mid").alias("hi"))
    out = spec.withColumns({"lo": bounds.select("lo").scalar(), "hi": bounds.select("hi").scalar()})
    return global_rank(out, [F.col("specialty").asc_nulls_last()], rank_type="int").select("specialty", "rank", "lo", "hi")


def skill_tokens_long(df: DataFrame, keep: Sequence[str] = ("url",)) -> DataFrame:
    """One row per skill token occurrence: ``keep`` columns, ``pos`` and ``token``."""
    return df.select(*keep, F.posexplode(fld.skill_tokens(F.col("skills"))).alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def top_skills(df: DataFrame, k: int = TOP_SKILLS) -> DataFrame:
    toks = df.select(F.explode(fld.skill_tokens(F.col("skills"))).alias("skill"))
    counts = toks.groupBy("skill").agg(F.count(F.lit(1)).alias("count"))
    return ranked(counts, [F.col("count").desc(), F.col("skill").asc()], k)


def top_skills_per(df: DataFrame, key: str, k: int = TOP_SKILLS) -> DataFrame:
    """The ``k`` most frequent tokens within each key value."""
    toks = df.select(key, F.explode(fld.skill_tokens(F.col("skills"))).alias("skill"))
    counts = toks.groupBy(key, "skill").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(key).orderBy(F.col("count").desc(), F.col("skill").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
