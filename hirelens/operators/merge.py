"""The feed merge: conformed feed rows to one clean postings table.

Stage order is part of the result: the outlier cap is computed with repeated
postings still present, and keep-first follows source precedence.  Cheap
link, title and salary checks run before the classifier, which is the most
expensive expression per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hirelens.functions import fields as fld
from hirelens.functions.classify import OTHER, Rule, label_of, label_projection, match_text
from hirelens.functions.salary import amount_from_text, has_salary, midpoint
from hirelens.operators.dedup import keep_first
from hirelens.operators.layout import spread
from hirelens.sources.tables import SOURCES

POSTINGS_COLUMNS = (
    "source", "source_rank", "seq", "title", "company", "location", "salary_min", "salary_max",
    "salary_mid", "salary_text", "skills", "specialty", "published_at", "url",
)

STAGES = (
    "input", "valid_rows", "has_salary", "it_only", "under_cap", "has_midpoint", "unique_url",
    "unique_title_company",
)


def with_repaired_url(df: DataFrame) -> DataFrame:
    return df.withColumn("url", fld.repair_url(F.col("url")))


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a usable link and a title of at least five characters."""
    return df.filter(fld.is_valid_link_and_title(F.col("url"), F.col("title")))


def filter_has_salary(df: DataFrame) -> DataFrame:
    """Keep rows with a positive bound or believable salary text."""
    return df.filter(has_salary(F.col("salary_min"), F.col("salary_max"), F.col("salary_text")))


def clean_dimensions(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "title": fld.clean_title(F.col("title")),
        "company": fld.clean_company(F.col("company")),
        "location": fld.clean_location(F.col("location")),
    })


def with_salary_mid(df: DataFrame) -> DataFrame:
    """Midpoint from the row's own bounds, else read from its salary text."""
    mid = midpoint(F.col("salary_min"), F.col("salary_max"))
    return df.withColumn("salary_mid", F.coalesce(mid, amount_from_text(F.col("salary_text"))))


def with_skills(df: DataFrame) -> DataFrame:
    return df.withColumn("skills", fld.combine_skills(F.col("skills"), F.col("requirements_text")))


def classify_specialty(
    df: DataFrame, rules: Sequence[Rule], title: str = "title", skills: str = "skills", generated: bool = False
) -> DataFrame:
    """Add ``specialty``: the first rule label matching title and skills.

    ``generated`` picks the code-generated form, for results that are only
    projected (or materialised) before anything filters on the label.
    """
    label = label_projection if generated else label_of
    return df.withColumn("_mt", match_text(F.col(title), F.col(skills))).withColumn(
        "specialty", label(F.col("_mt"), rules)
    ).drop("_mt")


def filter_it_only(df: DataFrame) -> DataFrame:
    return df.filter(F.col("specialty") != OTHER)


def with_published_at(df: DataFrame) -> DataFrame:
    return df.withColumn("published_at", fld.day_from_text(F.col("published_raw")))


def classify_rows(conformed: DataFrame, rules: Sequence[Rule], generated: bool = False) -> DataFrame:
    """Stages up to the cap except the IT gate: repair, check, clean, price, classify, date.

    With ``generated`` the label is a code-generated projection, about twice
    as fast; the caller must then materialise the rows before filtering on
    the label (see ``label_projection``).
    """
    df = filter_valid_rows(with_repaired_url(conformed))
    df = spread(clean_dimensions(filter_has_salary(df)))
    df = with_skills(with_salary_mid(df))
    return with_published_at(classify_specialty(df, rules, generated=generated))


def prepare(conformed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Stages up to the cap, lazily: the classified rows that pass the IT gate."""
    return filter_it_only(classify_rows(conformed, rules))


def salary_cap(df: DataFrame, col: str = "salary_mid", p: float = 0.995):
    """The exact ``p`` percentile of the non-null values, as a scalar subquery column.

    Linear interpolation between closest ranks, repeats counted.  The
    aggregate combines value counts map-side before its single final merge.
    """
    return df.agg(F.percentile(F.col(col), F.lit(p))).scalar()


def trim_salary_outliers(df: DataFrame, col: str = "salary_mid", p: float = 0.995, cap: Column | None = None) -> DataFrame:
    """Drop rows above the global ``p`` percentile, or above a given ``cap``; rows without a value stay."""
    cap = salary_cap(df, col, p) if cap is None else cap
    return df.filter(F.col(col).isNull() | (F.col(col) <= cap))


class StageLog:
    """Counts rows at the merge stages while the merge runs, without a pass of its own.

    Tasks that run again after an executor is lost may be counted twice, so
    the counts are for the log; ``stage_counts`` gives them exactly.
    """

    def __init__(self) -> None:
        self._seen: list[Observation] = []

    def watch(self, df: DataFrame, **counts: Column) -> DataFrame:
        self._seen.append(Observation())
        return df.observe(self._seen[-1], *[c.alias(stage) for stage, c in counts.items()])

    def watch_input(self, conformed: DataFrame) -> DataFrame:
        valid, priced = _valid_and_priced()
        return self.watch(conformed, input=F.count(F.lit(1)), valid_rows=F.count_if(valid), has_salary=F.count_if(valid & priced))

    def rows(self) -> dict[str, int]:
        """Rows after each stage, once the merge has been computed."""
        found = {stage: n for seen in self._seen for stage, n in seen.get.items()}
        return {stage: found.get(stage) or 0 for stage in STAGES}


def finalize(capped: DataFrame, stages: StageLog | None = None) -> DataFrame:
    """Require a midpoint, deduplicate twice, and project the postings columns; ``stages`` counts what each step leaves."""
    watch = stages.watch if stages else lambda df, **_: df
    n, order = F.count(F.lit(1)), ["source_rank", "seq"]
    priced = watch(capped, under_cap=n, has_midpoint=F.count("salary_mid")).filter(F.col("salary_mid").isNotNull())
    by_url = watch(keep_first(priced, ["url"], order), unique_url=n)
    return watch(keep_first(by_url, ["title", "company"], order), unique_title_company=n).select(*POSTINGS_COLUMNS)


def _valid_and_priced() -> tuple[Column, Column]:
    """Whether a conformed row has a usable link and title, and whether it states pay."""
    valid = fld.is_valid_link_and_title(fld.repair_url(F.col("url")), F.col("title"))
    return valid, has_salary(F.col("salary_min"), F.col("salary_max"), F.col("salary_text"))


def stage_counts_by_source(conformed: DataFrame, prepared: DataFrame) -> DataFrame:
    """Rows of each source left after each merge stage, from the conformed input and the prepared rows.

    Stages 2 and 3 are counted in the same pass over the input; stages 4 to 6
    in one pass over the prepared rows.  The cap and both duplicate stages
    work over all sources together.  A source without rows has zeros.
    """
    valid, priced = _valid_and_priced()
    first = conformed.groupBy("source").agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(valid & priced).alias("has_salary"),
    )
    under = F.col("salary_mid").isNull() | (F.col("salary_mid") <= salary_cap(prepared))
    second = prepared.groupBy("source").agg(
        F.count(F.lit(1)).alias("it_only"),
        F.count_if(under).alias("under_cap"),
        F.count_if(under & F.col("salary_mid").isNotNull()).alias("has_midpoint"),
    )
    order = ["source_rank", "seq"]
    by_url = keep_first(prepared.filter(under & F.col("salary_mid").isNotNull()), ["url"], order)
    third = by_url.groupBy("source").agg(F.count(F.lit(1)).alias("unique_url"))
    by_title = keep_first(by_url, ["title", "company"], order)
    fourth = by_title.groupBy("source").agg(F.count(F.lit(1)).alias("unique_title_company"))
    spark = conformed.sparkSession
    out = spark.createDataFrame([(s,) for s in SOURCES], "source string")
    for counts in (first, second, third, fourth):
        out = out.join(counts, "source", "left")
    stages = F.array(*[
        F.struct(
            F.lit(i).alias("stage_no"), F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).alias("rows"),
            F.coalesce(F.col(STAGES[max(i - 2, 0)]) - F.coalesce(F.col(s), F.lit(0)), F.lit(0)).alias("dropped"),
        )
        for i, s in enumerate(STAGES, 1)
    ])
    return out.select("source", F.inline(stages))


def stage_counts(conformed: DataFrame, prepared: DataFrame) -> DataFrame:
    """Rows surviving each merge stage, all sources together."""
    per_source = stage_counts_by_source(conformed, prepared)
    return per_source.groupBy("stage_no", "stage").agg(F.sum("rows").alias("rows"))
