"""Text helpers shared by every operator.

Posting text mixes Russian and English and arrives with non-breaking and
narrow no-break spaces, tabs and other Unicode separators.  "Whitespace"
here means every character that Python's ``str.isspace`` accepts, written
as one regex class that both Spark (Java regex) and DuckDB (RE2) read the
same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as whitespace: ASCII controls \t \n \v \f \r,
# the separators U+001C..U+001F, U+0085 (next line) and every Unicode
# space, line or paragraph separator (category Z).
WS_CHARS = r"\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\p{Z}"
WS = f"[{WS_CHARS}]"

# The same set spelled out as characters, for the faster non-regex trim.
WS_SET = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
NOT_WS = f"[^{WS_CHARS}]"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.btrim(c, F.lit(WS_SET))


def collapse_ws(c: Column) -> Column:
    """Turn every run of Unicode whitespace into one ASCII space."""
    return F.regexp_replace(c, f"{WS}+", " ")


def remove_ws(c: Column) -> Column:
    """Delete all Unicode whitespace."""
    return F.regexp_replace(c, f"{WS}+", "")


def is_blank(c: Column) -> Column:
    """True for null or a string made only of whitespace."""
    return c.isNull() | (F.length(strip(c)) == 0)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst substitutes column aliases into filters it pushes down; binding
    an expensive value through a one-element ``transform`` keeps it computed
    once per row even after such a rewrite.
    """
    return F.get(F.transform(F.array(value), body), 0)


def squash(c: Column) -> Column:
    """Strip, then collapse inner whitespace runs to one space."""
    return strip(collapse_ws(c))
