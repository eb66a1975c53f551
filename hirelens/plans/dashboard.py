"""Dashboard jobs over the stored board: the repaired rows, every chart's table, and the report.

Each job reads ``board`` and ``location_names`` from ``tables_dir``.  The
optional selection (specialties, inclusive salary range) filters the repaired
rows once; every chart is then a small aggregate of that selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions import fields as fld
from hirelens.functions.classify import OTHER
from hirelens.functions.salary import coerce_bound
from hirelens.operators import analysis as an
from hirelens.operators.merge import classify_specialty
from hirelens.operators.ranking import global_rank
from hirelens.operators.search import build_index, search
from hirelens.operators.sketches import daily_summaries, trailing
from hirelens.operators.trends import level_periods
from hirelens.plans.common import conformed_feeds, reuse, rules_from
from hirelens.plans.feeds import BOARD_COLUMNS, merge_into
from hirelens.sources import sinks, tables

ANALYSIS_COLUMNS = (
    "url", "source", "title", "company", "location", "loc_en", "salary_min", "salary_max", "salary_mid",
    "skills", "specialty", "published_at",
)


def analysis_rows(
    spark: SparkSession, tables_dir: str, specialties: Sequence[str] = (), lo: float | None = None, hi: float | None = None
) -> DataFrame:
    board = tables.read_board(spark, tables_dir)
    locations = tables.read_locations(spark, tables_dir)
    return an.analysis_rows(board, locations, specialties, lo, hi).select(*ANALYSIS_COLUMNS)


def translate_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    board = tables.read_board(spark, tables_dir).withColumn("location", fld.clean_location(F.col("location")))
    return an.translate_location(board, tables.read_locations(spark, tables_dir)).select("url", "location", "loc_en")


def tokenize_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.skill_tokens_long(tables.read_board(spark, tables_dir))


def trim_salary_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board rows under the global 99.5th percentile of midpoints (or without one), with the cap."""
    from hirelens.operators.merge import salary_cap

    board = tables.read_board(spark, tables_dir).withColumn("salary_mid", coerce_bound(F.col("salary_mid")))
    cap = salary_cap(board)
    kept = board.filter(F.col("salary_mid").isNull() | (F.col("salary_mid") <= cap))
    return kept.select("url", cap.alias("cap"))


def filter_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.filter_domain(analysis_rows(spark, tables_dir))


def summary_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.summary_kpis(analysis_rows(spark, tables_dir))


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_groups(analysis_rows(spark, tables_dir), "loc_en").select(
        F.col("loc_en").alias("location"), "count", "rank"
    )


def median_by_top_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.median_by_top(analysis_rows(spark, tables_dir), "loc_en").select(
        F.col("loc_en").alias("location"), "median", "rank"
    )


def salary_box_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.salary_box(analysis_rows(spark, tables_dir), "loc_en").withColumnRenamed("loc_en", "location")


def top_specialties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_groups(analysis_rows(spark, tables_dir), "specialty")


def top_specialties_by_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.best_paid(analysis_rows(spark, tables_dir), "specialty").select("specialty", "median", "rank")


def salary_box_by_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.salary_box(analysis_rows(spark, tables_dir), "specialty")


def top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_skills(analysis_rows(spark, tables_dir))


def report(selection: DataFrame) -> DataFrame:
    """Every dashboard section of one selection as rows (section, label, metric, value)."""
    sel = selection.persist(StorageLevel.MEMORY_AND_DISK)

    def long(df: DataFrame, section: str, label: str, metrics: Sequence[str]) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            F.col(label).cast("string").alias("label"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("_m"),
        ).select("section", "label", "_m.metric", "_m.value")

    # The kpi row exists only for a selection that has rows; every other
    # section is empty for an empty selection anyway.
    kpi = an.summary_kpis(sel).filter(F.col("rows") > 0)
    kpi_rows = kpi.select(
        F.lit("kpi").alias("section"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in kpi.columns])).alias("_k"),
    ).select("section", "_k.label", F.lit("value").alias("metric"), "_k.value")
    parts = [
        kpi_rows,
        long(an.top_groups(sel, "loc_en"), "top_locations", "loc_en", ["count"]),
        long(an.top_groups(sel, "specialty"), "top_specialties", "specialty", ["count"]),
        long(an.median_by_top(sel, "loc_en"), "median_by_location", "loc_en", ["median"]),
        long(an.best_paid(sel, "specialty"), "median_by_specialty", "specialty", ["median"]),
        long(an.salary_box(sel, "loc_en"), "box_by_location", "loc_en", ["min", "q1", "median", "q3", "max"]),
        long(an.salary_box(sel, "specialty"), "box_by_specialty", "specialty", ["min", "q1", "median", "q3", "max"]),
        long(an.top_skills(sel), "top_skills", "skill", ["count"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_report(
    spark: SparkSession, tables_dir: str, specialties: Sequence[str] = (), lo: float | None = None, hi: float | None = None
) -> DataFrame:
    return report(analysis_rows(spark, tables_dir, specialties, lo, hi))


def dashboard_from_feeds(
    spark: SparkSession, tables_dir: str, specialties: Sequence[str] = (), lo: float | None = None, hi: float | None = None,
    fmt: str = "parquet", out_dir: str | None = None,
) -> DataFrame:
    """Merge the six feeds, store the postings as Parquet or CSV, and report on what was stored.

    Without any posting left nothing is stored and the report is empty, also where older postings are.
    """
    path = sinks.table_dir(spark, f"dashboard_postings.{fmt}", out_dir)
    merged, counts = merge_into(conformed_feeds(spark, tables_dir), rules_from(spark, tables_dir), path, fmt, BOARD_COLUMNS)
    board = tables.read_postings(spark, path, fmt) if counts["unique_title_company"] else merged
    return report(an.analysis_rows(board, tables.read_locations(spark, tables_dir), specialties, lo, hi))


def salary_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = analysis_rows(spark, tables_dir)
    priced = F.coalesce((F.col("salary_min") > 0) | (F.col("salary_max") > 0), F.lit(False))
    g = df.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), an.quantiles().alias("_q"), F.count_if(priced).alias("_p"))
    return g.select(
        "source", "rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        (F.col("_p") / F.col("rows")).alias("priced_share"),
    )


def specialty_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis_rows(spark, tables_dir).groupBy("loc_en", "specialty").agg(
        F.count(F.lit(1)).alias("rows"), F.median("salary_mid").alias("median")
    )


def skill_salary_premium(spark: SparkSession, tables_dir: str, min_postings: int = 1) -> DataFrame:
    """How much postings naming a skill pay against postings that do not (ratio of medians)."""
    from hirelens.operators.skills import premium

    return premium(analysis_rows(spark, tables_dir), min_postings)


def skills_by_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_skills_per(analysis_rows(spark, tables_dir), "specialty").select("specialty", "skill", "count", "rank")


def skill_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from hirelens.operators.skills import pair_counts

    return pair_counts(analysis_rows(spark, tables_dir))


def company_hiring_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = analysis_rows(spark, tables_dir).groupBy("company").agg(
        F.count(F.lit(1)).alias("postings"),
        F.median("salary_mid").alias("median"),
        F.count_distinct("specialty").alias("specialties"),
    )
    return global_rank(g, [F.col("postings").desc(), F.col("company").asc_nulls_last()])


def salary_bands(spark: SparkSession, tables_dir: str, width: float = 25000.0) -> DataFrame:
    df = analysis_rows(spark, tables_dir)
    band = (F.floor(F.col("salary_mid") / F.lit(width)) * F.lit(width)).cast("double")
    return df.groupBy(band.alias("band_lo")).agg(F.count(F.lit(1)).alias("rows"))


def location_pay_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = analysis_rows(spark, tables_dir)
    overall = df.agg(F.median("salary_mid")).scalar()
    g = df.groupBy("loc_en").agg(F.count(F.lit(1)).alias("rows"), F.median("salary_mid").alias("median"))
    return g.withColumn("pay_index", F.col("median") / overall)


def specialty_share_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = analysis_rows(spark, tables_dir).groupBy("source", "specialty").agg(F.count(F.lit(1)).alias("rows"))
    return g.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("source")))


def _dated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis rows with a valid publication date, as ``day``, and its ``month``."""
    p = F.col("published_at")
    day = F.when(p.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(p, "yyyy-MM-dd"))
    rows = analysis_rows(spark, tables_dir).withColumn("day", day)
    return rows.withColumn("month", F.trunc("day", "month")).filter(F.col("month").isNotNull())


def skill_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the share of postings that ask for each skill, and its change since the calendar month before.

    A skill that vanished has one row with share 0.  The change is null where
    the month before has no postings.
    """
    rows = _dated_rows(spark, tables_dir)
    months = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    skills = rows.select("month", F.explode(F.array_distinct(fld.skill_tokens(F.col("skills")))).alias("skill"))
    counts = skills.groupBy("month", "skill").agg(F.count(F.lit(1)).alias("postings"))
    next_month = F.add_months("month", 1).alias("month")
    before = counts.select(next_month, "skill", F.col("postings").alias("postings_before"))
    months = months.join(months.select(next_month, F.col("n").alias("n_before")), "month", "left")
    both = counts.join(before, ["month", "skill"], "full").fillna(0, ["postings", "postings_before"]).join(months, "month")
    share = F.col("postings") / F.col("n")
    change = share - F.col("postings_before") / F.col("n_before")
    return both.select("month", "skill", "postings", share.alias("share"), change.alias("change"))


def relabel_board(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Relabel the stored board by the current specialty rules, and show what that changes per specialty.

    The relabelled board, without the postings that no rule matches, is stored
    as ``relabelled_board``.  Counts and medians cover the priced postings.
    """
    board = tables.read_board(spark, tables_dir)
    labelled = classify_specialty(board.withColumnRenamed("specialty", "_old"), rules_from(spark, tables_dir), generated=True)
    labelled = reuse(labelled.withColumnsRenamed({"specialty": "label", "_old": "specialty"}))
    relabelled = labelled.filter(F.col("label") != OTHER).withColumn("specialty", F.col("label")).select(*board.columns)
    sinks.write_table(relabelled, sinks.table_dir(spark, "relabelled_board", out_dir))
    rows = an.analysis_rows(labelled, tables.read_locations(spark, tables_dir))
    before = rows.groupBy("specialty").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("specialty") == F.col("label")).alias("kept"),
        F.median("salary_mid").alias("median_before"),
    )
    after = rows.groupBy(F.col("label").alias("specialty")).agg(
        F.count(F.lit(1)).alias("rows_after"), F.median("salary_mid").alias("median_after")
    )
    both = before.join(after, "specialty", "full").fillna(0, ["rows_before", "rows_after", "kept"])
    return both.select("specialty", "rows_before", "rows_after", "kept", "median_before", "median_after")


def monthly_specialty_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _dated_rows(spark, tables_dir)
    return df.groupBy("month", "specialty").agg(F.count(F.lit(1)).alias("rows"), F.median("salary_mid").alias("median"))


def salary_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings and median pay by board, specialty and location, with every subtotal.

    ``level`` names the columns that a row is grouped by; the others are null.
    Equal salaries of one group are counted before they are copied to the
    eight levels.
    """
    by = ["source", "specialty", "loc_en"]
    counts = analysis_rows(spark, tables_dir).groupBy(*by, "salary_mid").agg(F.count(F.lit(1)).alias("n"))
    cube = counts.cube(*by).agg(
        F.sum("n").alias("postings"), F.percentile("salary_mid", F.lit(0.5), F.col("n")).alias("median"),
        *[F.grouping(c).alias(f"_{c}") for c in by])
    level = F.concat_ws(",", *[F.when(F.col(f"_{c}") == 0, c) for c in by])
    return cube.filter("postings > 0").select(level.alias("level"), *by, "postings", "median")


def salary_sketches(spark: SparkSession, tables_dir: str, days: int = 30, out_dir: str | None = None) -> DataFrame:
    """Pay quartiles and number of employers per board over the trailing days, from stored daily summaries.

    The summaries are stored as ``salary_summaries``, one per board and day.
    """
    path = sinks.table_dir(spark, "salary_summaries", out_dir)
    summaries = daily_summaries(_dated_rows(spark, tables_dir))
    if not sinks.write_table(summaries, path):
        return trailing(summaries.limit(0), days)
    return trailing(sinks.read_written(spark, path, "parquet", summaries.schema), days)


def pay_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each specialty's monthly median pay kept one level."""
    months = monthly_specialty_salary(spark, tables_dir).filter("median > 0")
    return level_periods(months, "specialty", "month", "median").withColumnsRenamed(
        {"from_": "from_month", "to_": "to_month", "points": "months"})


#: Searches that job seekers often make.
SEARCHES = ("Data Scientist", "Аналитик данных", "Backend разработчик", "C++", "Node.js", "React Native")


def posting_search(spark: SparkSession, tables_dir: str, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """The ten stored postings whose title and skills match each search text best."""
    board = tables.read_board(spark, tables_dir)
    index = build_index(board, "url", F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("skills", F.lit(""))))
    found = search(index, searches).withColumnRenamed("id", "url")
    return board.select("url", "title").join(F.broadcast(found), "url").select("search", "rank", "url", "title", "score")
