"""Salary expressions: bounds, midpoints, amounts read from free text, the gate.

All functions build JVM-side Column expressions, so they stay inside
whole-stage code generation (array lambdas run interpreted but in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.text import WS, WS_CHARS, let, remove_ws

# Phrases that mark a salary text as "not stated" or "negotiable"; a text that
# matches one of them is not believable even when it carries digits.
NO_SALARY_PATTERNS = (
    f"не{WS}*указ",
    "not specified",
    "по договоренности",
    "по договорённости",
)

# Amounts in this inclusive range are taken for years and dropped.
YEAR_RANGE = (1900, 2030)

EN_DASH = "–"


def coerce_bound(c: Column) -> Column:
    """A numeric bound with NaN and infinities turned into null."""
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)


def midpoint(lo: Column, hi: Column) -> Column:
    """Mean of two positive bounds, else the one positive bound, else null."""
    return (
        F.when((lo > 0) & (hi > 0), (lo + hi) / 2.0)
        .when(lo > 0, lo)
        .when(hi > 0, hi)
        .otherwise(F.lit(None).cast("double"))
    )


def amount_candidates(text: Column, years: tuple[int, int] = YEAR_RANGE) -> Column:
    """Amounts a salary text names, after the tier and year rules.

    Runs of a digit followed by digits or whitespace are numbers once the
    whitespace is removed.  Numbers of at least 1000 are kept, or if there are
    none those from 100 to 999; then likely years are dropped.
    """
    runs = F.regexp_extract_all(text, F.lit(f"[0-9][0-9{WS_CHARS}]*"), 0)
    nums = F.transform(runs, lambda r: F.regexp_replace(r, f"{WS}+", "").cast("double"))

    def tiered(n: Column) -> Column:
        big = F.filter(n, lambda x: x >= 1000)
        mid = F.filter(n, lambda x: (x >= 100) & (x <= 999))
        return F.when(F.exists(n, lambda x: x >= 1000), big).otherwise(mid)

    return let(nums, lambda n: F.filter(tiered(n), lambda x: (x < years[0]) | (x > years[1])))


def amount_from_text(text: Column, years: tuple[int, int] = YEAR_RANGE) -> Column:
    """Mid-range of the amounts in a salary text, or null when it names none."""
    return let(
        amount_candidates(text, years),
        lambda a: F.when(F.size(a) > 0, (F.array_min(a) + F.array_max(a)) / 2.0).otherwise(F.lit(None).cast("double")),
    )


def has_four_digits(text: Column) -> Column:
    """True when the text, all whitespace removed, has four consecutive digits."""
    return F.coalesce(remove_ws(text).rlike("[0-9]{4}"), F.lit(False))


def says_no_salary(text: Column) -> Column:
    """True when the lowercased text matches a not-stated or negotiable phrase."""
    return F.coalesce(F.lower(text).rlike("|".join(NO_SALARY_PATTERNS)), F.lit(False))


def has_salary(lo: Column, hi: Column, text: Column) -> Column:
    """The salary gate: a positive bound, or believable salary text."""
    bound = F.coalesce((lo > 0) | (hi > 0), F.lit(False))
    return bound | (has_four_digits(text) & ~says_no_salary(text))


def _whole(c: Column) -> Column:
    # Truncate toward zero and print as a plain integer.
    return c.try_cast("long").cast("string")


def salary_text_from_bounds(lo: Column, hi: Column) -> Column:
    """'A – B', 'from A', 'to B' or 'Not specified'; a bound is present when not null and not 0."""
    has_lo = lo.isNotNull() & (lo != 0)
    has_hi = hi.isNotNull() & (hi != 0)
    return (
        F.when(has_lo & has_hi, F.concat(_whole(lo), F.lit(f" {EN_DASH} "), _whole(hi)))
        .when(has_lo, F.concat(F.lit("from "), _whole(lo)))
        .when(has_hi, F.concat(F.lit("to "), _whole(hi)))
        .otherwise(F.lit("Not specified"))
    )
