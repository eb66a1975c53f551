"""Jobs over the six stored feeds: each stage of the merge on its own, the merge, and feed audits.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions import fields as fld
from hirelens.functions import salary as sal
from hirelens.functions.classify import OTHER, Rule, decisive_keyword, label_of, label_projection, match_text, title_text
from hirelens.functions.text import WS, squash
from hirelens.operators import merge as mg
from hirelens.operators.conform import conform_one, with_text_from_bounds
from hirelens.operators.dedup import keep_first
from hirelens.operators.suggest import nearest_keys
from hirelens.plans.common import conformed_feeds, log, prepared_stage, reuse, rules_from
from hirelens.sources import sinks, tables

ORDER = ["source_rank", "seq"]

# Columns of the postings as the dashboard reads them: no landing position.
BOARD_COLUMNS = tuple(c for c in mg.POSTINGS_COLUMNS if c not in ORDER)

# Legal forms that do not tell two employers apart.
LEGAL_FORMS = ("ооо", "ао", "пао", "inc", "llc", "gmbh")


def conform_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feed rows in one schema, tagged with source and rank."""
    return conformed_feeds(spark, tables_dir)


def format_salary_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary text written from the bounds of the feeds that carry bounds but no text."""
    parts = [conform_one(tables.read_feed(spark, tables_dir, s), s) for s in ("json", "gov")]
    return parts[0].unionByName(parts[1]).select("source", "seq", "salary_text")


def repair_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformed_feeds(spark, tables_dir).select("source", "seq", fld.repair_url(F.col("url")).alias("url"))


def clean_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mg.clean_dimensions(conformed_feeds(spark, tables_dir)).select("source", "seq", "title", "company", "location")


def filter_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mg.filter_valid_rows(mg.with_repaired_url(conformed_feeds(spark, tables_dir))).select("source", "seq")


def filter_has_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mg.filter_has_salary(conformed_feeds(spark, tables_dir)).select("source", "seq")


def normalize_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    card = tables.read_feed(spark, tables_dir, "card")
    return card.select("seq", fld.day_from_text(F.col("date")).alias("published_at"))


def combine_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = conformed_feeds(spark, tables_dir)
    return df.select("source", "seq", fld.combine_skills(F.col("skills"), F.col("requirements_text")).alias("skills"))


def salary_midpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = conformed_feeds(spark, tables_dir).filter(F.col("source").isin("json", "gov", "detail"))
    return df.select("source", "seq", sal.midpoint(F.col("salary_min"), F.col("salary_max")).alias("salary_mid"))


def salary_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = conformed_feeds(spark, tables_dir)
    return df.select("source", "seq", sal.amount_from_text(F.col("salary_text")).alias("salary_from_text"))


def normalize_match_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = mg.with_skills(conformed_feeds(spark, tables_dir))
    return df.select("source", "seq", match_text(F.col("title"), F.col("skills")).alias("match_text"))


def classify_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = rules_from(spark, tables_dir)
    df = mg.with_skills(conformed_feeds(spark, tables_dir))
    return mg.classify_specialty(df, rules, generated=True).select("source", "seq", "specialty")


def classify_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = rules_from(spark, tables_dir)
    df = conformed_feeds(spark, tables_dir)
    df = df.withColumn("_tt", title_text(F.col("title")))
    return df.select("source", "seq", label_projection(F.col("_tt"), rules).alias("specialty"))


def dedup_feed_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First row per exact link within each feed, by seq."""
    df = conformed_feeds(spark, tables_dir)
    return keep_first(df, ["source", "url"], ["seq"]).select("source", "seq")


def _deduplicable(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = mg.with_repaired_url(conformed_feeds(spark, tables_dir))
    return df.withColumns({"title": fld.clean_title(F.col("title")), "company": fld.clean_company(F.col("company"))})


def dedup_two_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_first(keep_first(_deduplicable(spark, tables_dir), ["url"], ORDER), ["title", "company"], ORDER).select(
        "source", "seq"
    )


def merged_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings the merge produces, without writing them."""
    rules = rules_from(spark, tables_dir)
    prepared = prepared_stage(conformed_feeds(spark, tables_dir), rules)
    return mg.finalize(mg.trim_salary_outliers(prepared))


def merge_into(
    conformed: DataFrame, rules: list[Rule], output_path: str, fmt: str = "parquet", columns: Sequence[str] = mg.POSTINGS_COLUMNS
) -> tuple[DataFrame, dict[str, int]]:
    """Merge conformed feeds, replace the postings table at ``output_path`` and report stage counts.

    The prepared rows (the costly classified stage) are materialised once and
    feed both the outlier cap and the deduplication.  Nothing is written when
    the result is empty.  Returns the written table (read back) and the rows
    left after each stage, counted in the same pass.
    """
    stages = mg.StageLog()
    prepared = prepared_stage(stages.watch_input(conformed), rules)
    capped = mg.trim_salary_outliers(stages.watch(prepared, it_only=F.count(F.lit(1))), cap=mg.salary_cap(prepared))
    postings = mg.finalize(capped, stages).select(*columns)
    wrote = sinks.write_table(postings, output_path, fmt)
    counts = stages.rows()
    for stage, n in counts.items():
        log.info("merge stage %-22s %d rows", stage, n)
    if not wrote:
        log.info("merge produced no rows; %s left unchanged", output_path)
        return postings.limit(0), counts
    return sinks.read_written(conformed.sparkSession, output_path, fmt, postings.schema), counts


def merge_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the six feeds, replace the stored ``postings`` table and return it."""
    path = sinks.table_dir(spark, "postings", out_dir)
    return merge_into(conformed_feeds(spark, tables_dir), rules_from(spark, tables_dir), path)[0]


def merge_csv_feeds(spark: SparkSession, csv_dir: str, rules: list[Rule], output_path: str) -> DataFrame:
    """Merge the headed CSV files ``{source}_feed.csv`` of ``csv_dir`` into a headed CSV of postings.

    A missing, empty or unreadable file counts as no rows.
    """
    parts = [with_text_from_bounds(conform_one(df, s)) for s, df in tables.read_feeds(spark, csv_dir, "csv").items()]
    postings, _ = merge_into(reduce(DataFrame.unionByName, parts), rules, output_path, "csv", BOARD_COLUMNS)
    return postings.withColumn("skills", F.coalesce("skills", F.lit("")))


def stage_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merge's stage counts split by board, and what each stage dropped."""
    conformed = conformed_feeds(spark, tables_dir)
    return mg.stage_counts_by_source(conformed, prepared_stage(conformed, rules_from(spark, tables_dir)))


def employer_names(spark: SparkSession, tables_dir: str, legal_forms: Sequence[str] = LEGAL_FORMS) -> DataFrame:
    """Every company spelling with the employer it belongs to.

    Spellings that differ only in case, punctuation, spacing or legal form are
    one employer, named by its most frequent spelling (ties: the lowest).  A
    name made of legal forms or signs alone stands for itself.
    """
    per = mg.clean_dimensions(conformed_feeds(spark, tables_dir)).groupBy("company").agg(F.count(F.lit(1)).alias("rows"))
    words = F.split(F.regexp_replace(F.lower("company"), r"[^\p{L}\p{Nd}]", " "), " ")
    per = per.withColumn("_key", F.array_join(F.filter(words, lambda w: ~w.isin(*legal_forms)), ""))
    per = per.withColumn("_alone", F.when(F.col("_key") == "", F.col("company")).otherwise(""))
    groups = per.groupBy("_key", "_alone").agg(
        F.min(F.struct((-F.col("rows")).alias("n"), "company"))["company"].alias("employer"), F.sum("rows").alias("employer_rows")
    )
    return per.join(groups, ["_key", "_alone"]).select("company", "employer", "rows", "employer_rows")


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = rules_from(spark, tables_dir)
    conformed = conformed_feeds(spark, tables_dir)
    return mg.stage_counts(conformed, prepared_stage(conformed, rules))


def best_paid_specialties_from_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which specialties pay best: merge the feeds, then rank specialties by median salary."""
    from hirelens.operators.analysis import best_paid

    postings = merged_postings(spark, tables_dir)
    return best_paid(postings, "specialty", with_rows=True).select("specialty", "median", "postings", "rank")


def _valid_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = mg.filter_valid_rows(mg.with_repaired_url(conformed_feeds(spark, tables_dir)))
    return df.withColumns({"title": fld.clean_title(F.col("title")), "company": fld.clean_company(F.col("company"))})


def cross_source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, company) pairs found on at least two boards, with their first row."""
    df = _valid_clean(spark, tables_dir)
    g = df.groupBy("title", "company").agg(
        F.count_distinct("source").alias("sources"),
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct("source_rank", "seq", "source")).alias("_first"),
    )
    return g.filter(F.col("sources") >= 2).select(
        "title", "company", "sources", "rows",
        F.col("_first.source").alias("first_source"), F.col("_first.seq").alias("first_seq"),
    )


def salary_coverage_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = conformed_feeds(spark, tables_dir)
    bounds = F.coalesce((F.col("salary_min") > 0) | (F.col("salary_max") > 0), F.lit(False))
    gate = sal.has_salary(F.col("salary_min"), F.col("salary_max"), F.col("salary_text"))
    mid = F.coalesce(sal.midpoint(F.col("salary_min"), F.col("salary_max")), sal.amount_from_text(F.col("salary_text")))
    return df.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bounds).alias("with_bounds"),
        F.count_if(gate).alias("passes_gate"),
        F.count_if(mid.isNotNull()).alias("with_midpoint"),
    )


def unclassified_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles the rules leave as Other, most frequent first, to guide rule upkeep."""
    rules = rules_from(spark, tables_dir)
    df = mg.with_skills(mg.filter_valid_rows(mg.with_repaired_url(conformed_feeds(spark, tables_dir))))
    df = mg.classify_specialty(df, rules).filter(F.col("specialty") == OTHER)
    g = df.groupBy(F.lower(squash(F.col("title"))).alias("title")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source").alias("sources")
    )
    return g.orderBy(F.col("rows").desc(), F.col("title").asc_nulls_last())


def decisive_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule keyword, the rows whose label it decided."""
    rules = rules_from(spark, tables_dir)
    df = mg.with_skills(conformed_feeds(spark, tables_dir))
    df = df.withColumn("_mt", match_text(F.col("title"), F.col("skills")))
    df = df.withColumn("label", label_of(F.col("_mt"), rules)).filter(F.col("label") != OTHER)
    df = df.withColumn("keyword", decisive_keyword(F.col("_mt"), F.col("label"), rules))
    prio = spark.createDataFrame(
        [(lab, p) for lab, p in {r.label: r.priority for r in reversed(rules)}.items()], "label string, priority int"
    )
    g = df.groupBy("label", "keyword").agg(F.count(F.lit(1)).alias("rows"))
    return g.join(F.broadcast(prio), "label").select("priority", "label", "keyword", "rows")


def unreachable_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule keywords that can never occur in a match text, with the reason."""
    rules = tables.read_rules(spark, tables_dir)
    kw = rules.select("priority", "label", F.explode("keywords").alias("keyword"))
    sep = F.col("keyword").rlike("[,;/|‑–—]")
    case = F.lower(F.col("keyword")) != F.col("keyword")
    odd_space = F.regexp_replace(F.col("keyword"), WS, "") != F.regexp_replace(F.col("keyword"), " ", "")
    spacing = odd_space | F.col("keyword").contains("  ")
    reason = (
        F.when(sep, "separator").when(case, "case").when(spacing, "spacing").when(F.col("keyword") == "", "empty")
    )
    return kw.withColumn("reason", reason).filter(F.col("reason").isNotNull()).dropDuplicates(["label", "keyword"])


def unmapped_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw locations the dictionary does not translate, per board."""
    df = mg.clean_dimensions(conformed_feeds(spark, tables_dir)).filter(F.col("location") != fld.UNKNOWN)
    keys = tables.read_locations(spark, tables_dir).select(F.col("raw").alias("location")).distinct()
    return df.join(keys, "location", "left_anti").groupBy("source", "location").agg(F.count(F.lit(1)).alias("rows"))


def location_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For locations that the dictionary misses by at most two characters, its nearest keys.

    Shows typos, missing commas and other capitals, so that the dictionary can be extended.
    """
    missed = reuse(unmapped_locations(spark, tables_dir).groupBy("location").agg(F.sum("rows").alias("rows")))
    names = tables.read_locations(spark, tables_dir).select("raw", "name").distinct()
    near = nearest_keys(missed, names, "location", "raw")
    return near.join(names, "raw").join(missed, "location").select("location", "raw", "name", "edits", "rows")


def salary_text_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary texts that pass the gate yet name no amount, or carry digits but read as negotiable."""
    df = conformed_feeds(spark, tables_dir)
    bound = F.coalesce((F.col("salary_min") > 0) | (F.col("salary_max") > 0), F.lit(False))
    df = df.filter(~bound & F.col("salary_text").isNotNull())
    t = F.col("salary_text")
    gate = sal.has_four_digits(t) & ~sal.says_no_salary(t)
    reason = F.when(gate & sal.amount_from_text(t).isNull(), "no_amount").when(
        sal.has_four_digits(t) & sal.says_no_salary(t), "negotiable"
    )
    return df.select("source", "seq", "salary_text", reason.alias("reason")).filter(F.col("reason").isNotNull())


def invalid_rows_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing the link and title check, kept aside with the reason."""
    df = mg.with_repaired_url(conformed_feeds(spark, tables_dir))
    bad_url = ~(F.col("url").startswith("http") & (F.length(F.col("url")) > 12))
    short = F.coalesce(F.length(fld.clean_title(F.col("title"))) < 5, F.lit(True))
    reason = F.when(bad_url, "bad_url").when(short, "short_title")
    return df.select("source", "seq", "url", "title", reason.alias("reason")).filter(F.col("reason").isNotNull())


def reposted_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portal postings re-published under several links by one employer with one title."""
    d = tables.read_feed(spark, tables_dir, "detail")
    g = d.groupBy(fld.clean_title(F.col("title")).alias("title"), fld.strip(F.col("company")).alias("company")).agg(
        F.count_distinct("link").alias("links"),
        F.count(F.lit(1)).alias("rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return g.filter(F.col("links") >= 2)


def daily_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career-site postings per published day, and how many carry a believable salary."""
    card = keep_first(tables.read_feed(spark, tables_dir, "card"), ["link"], ["seq"])
    day = fld.day_from_text(F.col("date"))
    gate = sal.has_salary(F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("salary"))
    return (
        card.select(day.alias("published_at"), gate.alias("_p"))
        .filter(F.col("published_at").isNotNull())
        .groupBy("published_at")
        .agg(F.count(F.lit(1)).alias("postings"), F.count_if("_p").alias("priced"))
    )


def postings_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh merge against the stored board: new, removed, changed or unchanged per url."""
    fresh = merged_postings(spark, tables_dir).select(
        "url", *[F.col(c).alias(f"f_{c}") for c in ("title", "company", "salary_mid", "specialty")]
    ).withColumn("_f", F.lit(True))
    board = tables.read_board(spark, tables_dir).select(
        "url", *[F.col(c).alias(f"b_{c}") for c in ("title", "company", "salary_mid", "specialty")]
    ).withColumn("_b", F.lit(True))
    j = fresh.join(board, "url", "full_outer")
    same = None
    for c in ("title", "company", "salary_mid", "specialty"):
        eq = F.col(f"f_{c}").eqNullSafe(F.col(f"b_{c}"))
        same = eq if same is None else same & eq
    status = (
        F.when(F.col("_b").isNull(), "new").when(F.col("_f").isNull(), "removed").when(~same, "changed")
        .otherwise("unchanged")
    )
    return j.select("url", status.alias("status"))
