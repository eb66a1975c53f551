"""Field-level cleaning: links, names, places, dates and skill text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.text import NOT_WS, is_blank, squash, strip

UNKNOWN = "Unknown"

# Aggregator host whose listing links are sometimes glued before another
# board's absolute URL.
AGGREGATOR_HOST = "board-seek.example"

# Placeholder values skipped when joining skills and requirements.
SKILL_PLACEHOLDERS = ("nan", "not specified", "не указано", "не указана")

# Location spellings that mean "no location".
NO_LOCATION = ("nan", "none")

# Skill tokens that carry no information and are dropped.
SKILL_STOP_WORDS = ("not specified", "nan", "remote", "experience", "years", "engineer")

SKILL_SPLIT = "[,;|/\n]+"


def repair_url(url: Column, host: str = AGGREGATOR_HOST) -> Column:
    """Strip a link (null gives '') and undo a doubled aggregator origin."""
    u = F.coalesce(strip(url), F.lit(""))
    h = host.replace(".", r"\.")
    return F.regexp_replace(u, f"(?i)^https?://(?:www\\.)?{h}(https://{NOT_WS}+)$", "$1")


def is_valid_link_and_title(url: Column, title: Column) -> Column:
    """URL starts with 'http' and is longer than 12; stripped title has at least 5 characters."""
    ok_url = url.startswith("http") & (F.length(url) > 12)
    ok_title = F.length(strip(title)) >= 5
    return F.coalesce(ok_url & ok_title, F.lit(False))


def clean_title(title: Column) -> Column:
    return strip(title)


def clean_company(company: Column) -> Column:
    """Stripped company; null or blank becomes 'Unknown'."""
    return F.when(is_blank(company), F.lit(UNKNOWN)).otherwise(strip(company))


def clean_location(location: Column) -> Column:
    """Stripped location; null, blank, 'nan' or 'none' in any case become 'Unknown'."""
    s = strip(location)
    return F.when(is_blank(location) | F.lower(s).isin(*NO_LOCATION), F.lit(UNKNOWN)).otherwise(s)


def clean_specialty(specialty: Column) -> Column:
    """Stripped specialty; null, blank or 'nan' in any case become 'Unknown'."""
    s = strip(specialty)
    return F.when(is_blank(specialty) | (F.lower(s) == "nan"), F.lit(UNKNOWN)).otherwise(s)


def day_from_text(ts: Column) -> Column:
    """The calendar day written in the first ten characters, else null.

    Taking the text's own day keeps the local date whatever the offset.
    """
    head = F.substring(ts, 1, 10)
    return F.when(head.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def _skill_part(c: Column) -> Column:
    s = strip(c)
    return F.when(~is_blank(c) & ~F.lower(s).isin(*SKILL_PLACEHOLDERS), s)


def combine_skills(skills: Column, requirements: Column) -> Column:
    """Skills then requirements joined with ' | ', placeholders skipped; nothing gives ''."""
    return F.concat_ws(" | ", _skill_part(skills), _skill_part(requirements))


def skill_tokens(skills: Column) -> Column:
    """Array of normalised skill tokens, repeats kept, in text order."""
    parts = F.split(F.lower(F.coalesce(skills, F.lit(""))), SKILL_SPLIT)
    cleaned = F.transform(parts, lambda p: squash(p))
    return F.filter(
        cleaned,
        lambda t: (F.length(t) >= 3) & (F.length(t) <= 39) & ~t.isin(*SKILL_STOP_WORDS),
    )

