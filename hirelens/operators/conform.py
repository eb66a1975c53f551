"""Bring the six differently shaped feeds into one postings schema.

The mapping from each feed's columns to the common columns is plain
configuration; ``conform`` turns it into one ``select`` per feed and unions
the results by name, so Catalyst prunes every column a later stage ignores.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.salary import coerce_bound, salary_text_from_bounds
from hirelens.sources.tables import SOURCE_RANK, SOURCES

CONFORMED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("source", "string"),
    ("source_rank", "int"),
    ("seq", "bigint"),
    ("title", "string"),
    ("company", "string"),
    ("location", "string"),
    ("salary_min", "double"),
    ("salary_max", "double"),
    ("salary_text", "string"),
    ("skills", "string"),
    ("requirements_text", "string"),
    ("published_raw", "string"),
    ("url", "string"),
)

# Target column -> feed column, per feed.  A feed with bounds but no salary
# text gets one written from its bounds (marked "<bounds>").
MAPPINGS: dict[str, dict[str, str]] = {
    "rss": {"location": "location", "salary_text": "salary"},
    "json": {
        "location": "location", "salary_min": "salary_min", "salary_max": "salary_max",
        "salary_text": "<bounds>", "skills": "skills",
    },
    "gov": {
        "location": "region", "salary_min": "salary_min", "salary_max": "salary_max",
        "salary_text": "<bounds>", "requirements_text": "skills_req",
    },
    "detail": {
        "location": "region", "salary_min": "salary_min", "salary_max": "salary_max",
        "salary_text": "salary_text", "requirements_text": "skills_req",
    },
    "card": {"salary_text": "salary", "skills": "skills", "published_raw": "date"},
    "anchor": {"location": "region", "salary_text": "salary"},
}


def conform_one(df: DataFrame, source: str, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """One feed in the common schema, tagged with its source and rank."""
    m = {"title": "title", "company": "company", "url": "link", "seq": "seq", **(mapping or MAPPINGS[source])}
    exprs: dict[str, Column] = {
        "source": F.lit(source),
        "source_rank": F.lit(SOURCE_RANK.get(source, len(SOURCE_RANK))).cast("int"),
    }
    for name, typ in CONFORMED_COLUMNS:
        if name in exprs:
            continue
        src = m.get(name)
        if src == "<bounds>":
            continue
        if src is None:
            exprs[name] = F.lit(None).cast(typ)
        elif name in ("salary_min", "salary_max"):
            exprs[name] = coerce_bound(F.col(src))
        else:
            exprs[name] = F.col(src).cast(typ)
    if m.get("salary_text") == "<bounds>":
        exprs["salary_text"] = salary_text_from_bounds(exprs["salary_min"], exprs["salary_max"])
    return df.select(*[exprs[n].alias(n) for n, _ in CONFORMED_COLUMNS])


def conform(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union-all by name of every feed, in source order; absent feeds add no rows."""
    parts = [conform_one(feeds[s], s) for s in SOURCES if s in feeds]
    parts += [conform_one(df, s) for s, df in feeds.items() if s not in SOURCES]
    if not parts:
        raise ValueError("no feeds given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_text_from_bounds(conformed: DataFrame) -> DataFrame:
    """One conformed feed whose salary text is written from its bounds where no row of the feed has a text."""
    has_text = conformed.agg(F.count("salary_text")).scalar() > 0
    written = salary_text_from_bounds(F.col("salary_min"), F.col("salary_max"))
    return conformed.withColumn("salary_text", F.when(has_text, F.col("salary_text")).otherwise(written))
