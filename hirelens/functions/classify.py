"""Ordered keyword rules compiled into one CASE expression.

A rule is ``(priority, label, keywords)``.  The label of the lowest priority
rule with any keyword occurring as a plain substring of the match text wins;
nothing matching gives ``Other``.  Keywords are used verbatim: spaces inside or
around a keyword are its only word boundaries, so they are never trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import WS_CHARS, let, squash, strip

OTHER = "Other"

# The dashes folded to '-' before matching: U+2011, U+2013, U+2014.
DASHES = "‑–—"


@dataclass(frozen=True)
class Rule:
    priority: int
    label: str
    keywords: tuple[str, ...]


def load_rules(rules_df: DataFrame) -> list[Rule]:
    """Read a rules table ``(priority, label, keywords)`` into priority order.

    The table is a bounded configuration dimension, so it is read to the
    driver once to compile the classifier; a table too large for that is
    rejected rather than silently truncated.
    """
    rows = rules_df.select("priority", "label", "keywords").collect()
    out = [
        Rule(int(r["priority"]), r["label"], tuple(k for k in (r["keywords"] or []) if k is not None))
        for r in rows
        if r["priority"] is not None and r["label"] is not None
    ]
    return sorted(out, key=lambda r: (r.priority, r.label))


def match_text(title: Column, skills: Column) -> Column:
    """Normalised text the rules are matched against, padded with one space.

    Title and skills are joined by a space and lowercased; the three dashes
    become '-'; each run of ',' ';' '/' '|' or whitespace becomes one space;
    the result is stripped.  Under two characters gives null.
    """
    joined = F.lower(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(skills, F.lit(""))))
    folded = F.translate(joined, DASHES, "---")
    spaced = strip(F.regexp_replace(folded, f"[,;/|{WS_CHARS}]+", " "))
    return let(spaced, lambda t: F.when(F.length(t) >= 2, F.concat(F.lit(" "), t, F.lit(" "))))


def title_text(title: Column) -> Column:
    """Lighter normalisation for title-only labelling: strip, lowercase, collapse spaces."""
    return let(F.lower(squash(title)), lambda t: F.when(F.length(t) >= 2, F.concat(F.lit(" "), t, F.lit(" "))))


def _any_keyword(text: Column, keywords: Sequence[str]) -> Column:
    if not keywords:
        return F.lit(False)
    return F.exists(F.array(*[F.lit(k) for k in keywords]), lambda k: F.instr(text, k) > 0)


def label_of(text: Column, rules: Sequence[Rule], other: str = OTHER) -> Column:
    """First label, in rule order, having a keyword inside ``text``; null text gives ``other``."""

    def case(t: Column) -> Column:
        expr = F.when(t.isNull(), F.lit(other))
        for r in rules:
            expr = expr.when(_any_keyword(t, r.keywords), F.lit(r.label))
        return expr.otherwise(F.lit(other))

    return let(text, case)


def label_projection(text: Column, rules: Sequence[Rule], other: str = OTHER) -> Column:
    """The same label as ``label_of``, as a code-generated chain of ``contains`` tests.

    Faster inside a projection, but a filter on its result may be pushed below
    that projection with ``text`` inlined into every test; use it only where
    the label is filtered after a materialised stage, and ``label_of`` elsewhere.
    """
    expr = F.when(text.isNull(), F.lit(other))
    for r in rules:
        hit = F.lit(False)
        for k in r.keywords:
            hit = hit | text.contains(k)
        expr = expr.when(hit, F.lit(r.label))
    return expr.otherwise(F.lit(other))


def decisive_keyword(text: Column, label: Column, rules: Sequence[Rule]) -> Column:
    """The first keyword of the winning rule, in list order, that occurs in ``text``."""
    by_label: dict[str, list[str]] = {}
    for r in rules:
        by_label.setdefault(r.label, list(r.keywords))
    if not by_label:
        return F.lit(None).cast("string")
    kw_map = F.create_map(
        *[x for lab, kws in by_label.items() for x in (F.lit(lab), F.array(*[F.lit(k) for k in kws]).cast("array<string>"))]
    )
    return F.get(F.filter(F.element_at(kw_map, label), lambda k: F.instr(text, k) > 0), 0)
