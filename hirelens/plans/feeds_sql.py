"""Reference SQL (DuckDB) for the feed jobs in ``feeds.py``.

Each constant states in plain SQL what the matching Spark job returns, over
the tables registered as views under their own names.  The tests run both
and compare.  The SQL fragments below are written once and composed into the
constants; they share the whitespace class and phrase lists with the Spark
code so both sides read text the same way.
"""

from __future__ import annotations

from hirelens.functions.classify import DASHES
from hirelens.functions.fields import AGGREGATOR_HOST, NO_LOCATION, SKILL_PLACEHOLDERS
from hirelens.functions.salary import EN_DASH, NO_SALARY_PATTERNS, YEAR_RANGE
from hirelens.functions.text import NOT_WS, WS, WS_CHARS


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, {_q(f'^{WS}+|{WS}+$')}, '', 'g')"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR length({_strip(x)}) = 0)"


def _bound(x: str) -> str:
    return f"CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE {x} END"


def _whole(x: str) -> str:
    return f"CAST(CAST(trunc({x}) AS BIGINT) AS VARCHAR)"


def _fmt(lo: str, hi: str) -> str:
    has_lo, has_hi = f"({lo} IS NOT NULL AND {lo} <> 0)", f"({hi} IS NOT NULL AND {hi} <> 0)"
    return (
        f"CASE WHEN {has_lo} AND {has_hi} THEN {_whole(lo)} || ' {EN_DASH} ' || {_whole(hi)} "
        f"WHEN {has_lo} THEN 'from ' || {_whole(lo)} WHEN {has_hi} THEN 'to ' || {_whole(hi)} "
        "ELSE 'Not specified' END"
    )


def _mid(lo: str, hi: str) -> str:
    return f"CASE WHEN {lo} > 0 AND {hi} > 0 THEN ({lo} + {hi}) / 2.0 WHEN {lo} > 0 THEN {lo} WHEN {hi} > 0 THEN {hi} END"


def _from_text(t: str) -> str:
    nums = (
        f"list_transform(regexp_extract_all({t}, {_q(f'[0-9][0-9{WS_CHARS}]*')}), "
        f"lambda r: CAST(regexp_replace(r, {_q(WS + '+')}, '', 'g') AS DOUBLE))"
    )
    big = f"list_filter({nums}, lambda x: x >= 1000)"
    mid = f"list_filter({nums}, lambda x: x >= 100 AND x <= 999)"
    tier = f"(CASE WHEN len({big}) > 0 THEN {big} ELSE {mid} END)"
    kept = f"list_filter({tier}, lambda x: x < {YEAR_RANGE[0]} OR x > {YEAR_RANGE[1]})"
    return f"(CASE WHEN len({kept}) > 0 THEN (list_min({kept}) + list_max({kept})) / 2.0 END)"


def _four_digits(t: str) -> str:
    return f"coalesce(regexp_matches(regexp_replace({t}, {_q(WS + '+')}, '', 'g'), '[0-9]{{4}}'), false)"


def _no_salary(t: str) -> str:
    return f"coalesce(regexp_matches(lower({t}), {_q('|'.join(NO_SALARY_PATTERNS))}), false)"


def _gate(lo: str, hi: str, t: str) -> str:
    return f"(coalesce({lo} > 0 OR {hi} > 0, false) OR ({_four_digits(t)} AND NOT {_no_salary(t)}))"


def _repair(u: str) -> str:
    h = AGGREGATOR_HOST.replace(".", "\\.")
    pat = f"(?i)^https?://(?:www\\.)?{h}(https://{NOT_WS}+)$"
    return f"regexp_replace(coalesce({_strip(u)}, ''), {_q(pat)}, '\\1')"


def _valid(u: str, title: str) -> str:
    return f"coalesce(starts_with({u}, 'http') AND length({u}) > 12 AND length({_strip(title)}) >= 5, false)"


def _company(c: str) -> str:
    return f"CASE WHEN {_blank(c)} THEN 'Unknown' ELSE {_strip(c)} END"


def _location(c: str) -> str:
    words = ", ".join(_q(w) for w in NO_LOCATION)
    return f"CASE WHEN {_blank(c)} OR lower({_strip(c)}) IN ({words}) THEN 'Unknown' ELSE {_strip(c)} END"


def _skill_part(c: str) -> str:
    words = ", ".join(_q(w) for w in SKILL_PLACEHOLDERS)
    return f"CASE WHEN NOT {_blank(c)} AND lower({_strip(c)}) NOT IN ({words}) THEN {_strip(c)} END"


def _skills(s: str, r: str) -> str:
    return f"concat_ws(' | ', {_skill_part(s)}, {_skill_part(r)})"


def _match_text(title: str, skills: str) -> str:
    joined = f"lower(coalesce({title}, '') || ' ' || coalesce({skills}, ''))"
    spaced = _strip(f"regexp_replace(translate({joined}, {_q(DASHES)}, '---'), {_q(f'[,;/|{WS_CHARS}]+')}, ' ', 'g')")
    return f"CASE WHEN length({spaced}) >= 2 THEN ' ' || {spaced} || ' ' END"


def _label(mt: str) -> str:
    return (
        f"coalesce((SELECT r.label FROM specialty_rules r WHERE {mt} IS NOT NULL AND "
        f"len(list_filter(r.keywords, lambda k: contains({mt}, k))) > 0 ORDER BY r.priority LIMIT 1), 'Other')"
    )


def _day(t: str) -> str:
    head = f"substr({t}, 1, 10)"
    return f"CASE WHEN regexp_matches({head}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END"


CONFORMED_CTE = f"""conformed AS (
  SELECT 'rss' AS source, 0 AS source_rank, seq, title, company, location,
         CAST(NULL AS DOUBLE) AS salary_min, CAST(NULL AS DOUBLE) AS salary_max, salary AS salary_text,
         CAST(NULL AS VARCHAR) AS skills, CAST(NULL AS VARCHAR) AS requirements_text,
         CAST(NULL AS VARCHAR) AS published_raw, link AS url FROM rss_feed
  UNION ALL
  SELECT 'json', 1, seq, title, company, location, {_bound('salary_min')}, {_bound('salary_max')},
         {_fmt(_bound('salary_min'), _bound('salary_max'))}, skills, NULL, NULL, link FROM json_feed
  UNION ALL
  SELECT 'gov', 2, seq, title, company, region, {_bound('salary_min')}, {_bound('salary_max')},
         {_fmt(_bound('salary_min'), _bound('salary_max'))}, NULL, skills_req, NULL, link FROM gov_feed
  UNION ALL
  SELECT 'detail', 3, seq, title, company, region, {_bound('salary_min')}, {_bound('salary_max')},
         salary_text, NULL, skills_req, NULL, link FROM detail_feed
  UNION ALL
  SELECT 'card', 4, seq, title, company, NULL, NULL, NULL, salary, skills, NULL, date, link FROM card_feed
  UNION ALL
  SELECT 'anchor', 5, seq, title, company, region, NULL, NULL, salary, NULL, NULL, NULL, link FROM anchor_feed
)"""

# Rows up to the cap: repaired, checked, priced, cleaned, classified, dated.
PREPARED_CTES = f"""{CONFORMED_CTE},
repaired AS (
  SELECT * REPLACE ({_repair('url')} AS url) FROM conformed
),
valid AS (
  SELECT * FROM repaired WHERE {_valid('url', 'title')}
),
priced AS (
  SELECT * FROM valid WHERE {_gate('salary_min', 'salary_max', 'salary_text')}
),
cleaned AS (
  SELECT * REPLACE ({_strip('title')} AS title, {_company('company')} AS company, {_location('location')} AS location),
         coalesce({_mid('salary_min', 'salary_max')}, {_from_text('salary_text')}) AS salary_mid
  FROM priced
),
skilled AS (
  SELECT * REPLACE ({_skills('skills', 'requirements_text')} AS skills) FROM cleaned
),
labelled AS (
  SELECT *, {_label('mt')} AS specialty FROM (SELECT *, {_match_text('title', 'skills')} AS mt FROM skilled)
),
prepared AS (
  SELECT * EXCLUDE (mt), {_day('published_raw')} AS published_at FROM labelled WHERE specialty <> 'Other'
)"""

POSTINGS_CTES = f"""{PREPARED_CTES},
capped AS (
  SELECT * FROM prepared
  WHERE salary_mid IS NULL OR salary_mid <= (SELECT quantile_cont(salary_mid, 0.995) FROM prepared)
),
by_url AS (
  SELECT * FROM capped WHERE salary_mid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY source_rank, seq) = 1
),
postings AS (
  SELECT source, source_rank, seq, title, company, location, salary_min, salary_max, salary_mid, salary_text,
         skills, specialty, published_at, url
  FROM by_url QUALIFY row_number() OVER (PARTITION BY title, company ORDER BY source_rank, seq) = 1
)"""

CONFORM_FEEDS_SQL = f"WITH {CONFORMED_CTE} SELECT * FROM conformed"

FORMAT_SALARY_TEXT_SQL = f"WITH {CONFORMED_CTE} SELECT source, seq, salary_text FROM conformed WHERE source IN ('json', 'gov')"

REPAIR_URL_SQL = f"WITH {CONFORMED_CTE} SELECT source, seq, {_repair('url')} AS url FROM conformed"

CLEAN_DIMENSIONS_SQL = (
    f"WITH {CONFORMED_CTE} SELECT source, seq, {_strip('title')} AS title, {_company('company')} AS company, "
    f"{_location('location')} AS location FROM conformed"
)

FILTER_VALID_ROWS_SQL = f"WITH {CONFORMED_CTE} SELECT source, seq FROM conformed WHERE {_valid(_repair('url'), 'title')}"

NORMALIZE_DATE_SQL = f"SELECT seq, {_day('date')} AS published_at FROM card_feed"

COMBINE_SKILLS_SQL = f"WITH {CONFORMED_CTE} SELECT source, seq, {_skills('skills', 'requirements_text')} AS skills FROM conformed"

SALARY_MIDPOINT_SQL = (
    f"WITH {CONFORMED_CTE} SELECT source, seq, {_mid('salary_min', 'salary_max')} AS salary_mid FROM conformed "
    "WHERE source IN ('json', 'gov', 'detail')"
)

SALARY_FROM_TEXT_SQL = f"WITH {CONFORMED_CTE} SELECT source, seq, {_from_text('salary_text')} AS salary_from_text FROM conformed"

FILTER_HAS_SALARY_SQL = (
    f"WITH {CONFORMED_CTE} SELECT source, seq FROM conformed WHERE {_gate('salary_min', 'salary_max', 'salary_text')}"
)

NORMALIZE_MATCH_TEXT_SQL = (
    f"WITH {CONFORMED_CTE} SELECT source, seq, {_match_text('title', _skills('skills', 'requirements_text'))} AS match_text "
    "FROM conformed"
)

CLASSIFY_SPECIALTY_SQL = f"""WITH {CONFORMED_CTE},
m AS (SELECT source, seq, {_match_text('title', _skills('skills', 'requirements_text'))} AS mt FROM conformed)
SELECT source, seq, {_label('mt')} AS specialty FROM m"""

CLASSIFY_TITLE_SQL = f"""WITH {CONFORMED_CTE},
t AS (SELECT source, seq, lower(regexp_replace({_strip('title')}, {_q(WS + '+')}, ' ', 'g')) AS tt FROM conformed),
m AS (SELECT source, seq, CASE WHEN length(tt) >= 2 THEN ' ' || tt || ' ' END AS mt FROM t)
SELECT source, seq, {_label('mt')} AS specialty FROM m"""

DEDUP_FEED_LINKS_SQL = f"""WITH {CONFORMED_CTE}
SELECT source, seq FROM conformed QUALIFY row_number() OVER (PARTITION BY source, url ORDER BY seq) = 1"""

DEDUP_TWO_PASS_SQL = f"""WITH {CONFORMED_CTE},
c AS (SELECT source, source_rank, seq, {_repair('url')} AS url, {_strip('title')} AS title, {_company('company')} AS company
      FROM conformed),
p1 AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY url ORDER BY source_rank, seq) = 1)
SELECT source, seq FROM p1 QUALIFY row_number() OVER (PARTITION BY title, company ORDER BY source_rank, seq) = 1"""

MERGE_POSTINGS_SQL = f"WITH {POSTINGS_CTES} SELECT * FROM postings"

STAGE_COUNTS_SQL = f"""WITH {POSTINGS_CTES}
SELECT * FROM (VALUES
  (1, 'input', (SELECT count(*) FROM conformed)),
  (2, 'valid_rows', (SELECT count(*) FROM valid)),
  (3, 'has_salary', (SELECT count(*) FROM priced)),
  (4, 'it_only', (SELECT count(*) FROM prepared)),
  (5, 'under_cap', (SELECT count(*) FROM capped)),
  (6, 'has_midpoint', (SELECT count(*) FROM capped WHERE salary_mid IS NOT NULL)),
  (7, 'unique_url', (SELECT count(*) FROM by_url)),
  (8, 'unique_title_company', (SELECT count(*) FROM postings))
) AS t(stage_no, stage, rows)"""

BEST_PAID_SPECIALTIES_FROM_FEEDS_SQL = f"""WITH {POSTINGS_CTES},
g AS (SELECT specialty, quantile_cont(salary_mid, 0.5) AS median, count(*) AS postings FROM postings GROUP BY specialty),
top AS (SELECT * FROM g ORDER BY median DESC, specialty LIMIT 12)
SELECT specialty, median, postings, CAST(row_number() OVER (ORDER BY median, specialty) AS INTEGER) AS rank FROM top"""

_VALID_CLEAN = f"""{CONFORMED_CTE},
vc AS (SELECT source, source_rank, seq, {_strip('title')} AS title, {_company('company')} AS company
       FROM conformed WHERE {_valid(_repair('url'), 'title')})"""

CROSS_SOURCE_DUPLICATES_SQL = f"""WITH {_VALID_CLEAN}
SELECT title, company, count(DISTINCT source) AS sources, count(*) AS rows,
       arg_min(source, (source_rank, seq)) AS first_source, arg_min(seq, (source_rank, seq)) AS first_seq
FROM vc GROUP BY title, company HAVING count(DISTINCT source) >= 2"""

SALARY_COVERAGE_BY_SOURCE_SQL = f"""WITH {CONFORMED_CTE}
SELECT source, count(*) AS rows,
  sum(CASE WHEN coalesce(salary_min > 0 OR salary_max > 0, false) THEN 1 ELSE 0 END)::BIGINT AS with_bounds,
  sum(CASE WHEN {_gate('salary_min', 'salary_max', 'salary_text')} THEN 1 ELSE 0 END)::BIGINT AS passes_gate,
  sum(CASE WHEN coalesce({_mid('salary_min', 'salary_max')}, {_from_text('salary_text')}) IS NOT NULL THEN 1 ELSE 0 END)::BIGINT
    AS with_midpoint
FROM conformed GROUP BY source"""

UNCLASSIFIED_TITLES_SQL = f"""WITH {CONFORMED_CTE},
v AS (SELECT source, title, {_match_text('title', _skills('skills', 'requirements_text'))} AS mt
      FROM conformed WHERE {_valid(_repair('url'), 'title')}),
o AS (SELECT * FROM v WHERE {_label('mt')} = 'Other')
SELECT lower(regexp_replace({_strip('title')}, {_q(WS + '+')}, ' ', 'g')) AS title, count(*) AS rows,
       count(DISTINCT source) AS sources
FROM o GROUP BY 1"""

INVALID_ROWS_QUARANTINE_SQL = f"""WITH {CONFORMED_CTE},
r AS (SELECT source, seq, {_repair('url')} AS url, title FROM conformed)
SELECT source, seq, url, title,
  CASE WHEN NOT (starts_with(url, 'http') AND length(url) > 12) THEN 'bad_url'
       WHEN coalesce(length({_strip('title')}) < 5, true) THEN 'short_title' END AS reason
FROM r WHERE reason IS NOT NULL"""

SALARY_TEXT_QUARANTINE_SQL = f"""WITH {CONFORMED_CTE},
c AS (SELECT * FROM conformed WHERE NOT coalesce(salary_min > 0 OR salary_max > 0, false) AND salary_text IS NOT NULL)
SELECT source, seq, salary_text,
  CASE WHEN {_four_digits('salary_text')} AND NOT {_no_salary('salary_text')} AND {_from_text('salary_text')} IS NULL
         THEN 'no_amount'
       WHEN {_four_digits('salary_text')} AND {_no_salary('salary_text')} THEN 'negotiable' END AS reason
FROM c WHERE reason IS NOT NULL"""

UNMAPPED_LOCATIONS_SQL = f"""WITH {CONFORMED_CTE},
c AS (SELECT source, {_location('location')} AS location FROM conformed)
SELECT source, location, count(*) AS rows FROM c
WHERE location <> 'Unknown' AND location NOT IN (SELECT raw FROM location_names WHERE raw IS NOT NULL)
GROUP BY source, location"""

REPOSTED_POSTINGS_SQL = f"""SELECT {_strip('title')} AS title, {_strip('company')} AS company, count(DISTINCT link) AS links,
  count(*) AS rows, min(seq) AS first_seq, max(seq) AS last_seq
FROM detail_feed GROUP BY 1, 2 HAVING count(DISTINCT link) >= 2"""

DAILY_POSTINGS_SQL = f"""WITH c AS (
  SELECT * FROM card_feed QUALIFY row_number() OVER (PARTITION BY link ORDER BY seq) = 1
), d AS (SELECT {_day('date')} AS published_at, {_gate('NULL', 'NULL', 'salary')} AS p FROM c)
SELECT published_at, count(*) AS postings, sum(CASE WHEN p THEN 1 ELSE 0 END)::BIGINT AS priced
FROM d WHERE published_at IS NOT NULL GROUP BY published_at"""

POSTINGS_CHANGES_SQL = f"""WITH {POSTINGS_CTES},
b AS (SELECT DISTINCT ON (url) url, title, company, salary_mid, specialty FROM board)
SELECT coalesce(f.url, b.url) AS url,
  CASE WHEN b.url IS NULL THEN 'new' WHEN f.url IS NULL THEN 'removed'
       WHEN f.title IS NOT DISTINCT FROM b.title AND f.company IS NOT DISTINCT FROM b.company
        AND f.salary_mid IS NOT DISTINCT FROM b.salary_mid AND f.specialty IS NOT DISTINCT FROM b.specialty
       THEN 'unchanged' ELSE 'changed' END AS status
FROM postings f FULL OUTER JOIN b ON f.url = b.url"""

UNREACHABLE_KEYWORDS_SQL = f"""WITH k AS (SELECT priority, label, unnest(keywords) AS keyword FROM specialty_rules),
r AS (SELECT priority, label, keyword,
  CASE WHEN regexp_matches(keyword, {_q('[,;/|' + DASHES + ']')}) THEN 'separator'
       WHEN lower(keyword) <> keyword THEN 'case'
       WHEN regexp_replace(keyword, {_q(WS)}, '', 'g') <> replace(keyword, ' ', '') OR contains(keyword, '  ')
         THEN 'spacing'
       WHEN keyword = '' THEN 'empty' END AS reason FROM k)
SELECT DISTINCT ON (label, keyword) priority, label, keyword, reason FROM r WHERE reason IS NOT NULL"""

DECISIVE_KEYWORDS_SQL = f"""WITH {CONFORMED_CTE},
m AS (SELECT {_match_text('title', _skills('skills', 'requirements_text'))} AS mt FROM conformed),
l AS (SELECT mt, {_label('mt')} AS label FROM m),
d AS (SELECT l.label, (SELECT list_filter(r.keywords, lambda k: contains(l.mt, k))[1] FROM specialty_rules r
                       WHERE r.label = l.label ORDER BY r.priority LIMIT 1) AS keyword
      FROM l WHERE l.label <> 'Other')
SELECT (SELECT min(priority) FROM specialty_rules r WHERE r.label = d.label) AS priority, label, keyword,
       count(*) AS rows
FROM d GROUP BY label, keyword"""

STAGE_COUNTS_BY_SOURCE_SQL = f"""WITH {POSTINGS_CTES},
s AS (SELECT unnest(['rss', 'json', 'gov', 'detail', 'card', 'anchor']) AS source),
c AS (
  SELECT source, unnest([
    (1, 'input', (SELECT count(*) FROM conformed t WHERE t.source = s.source)),
    (2, 'valid_rows', (SELECT count(*) FROM valid t WHERE t.source = s.source)),
    (3, 'has_salary', (SELECT count(*) FROM priced t WHERE t.source = s.source)),
    (4, 'it_only', (SELECT count(*) FROM prepared t WHERE t.source = s.source)),
    (5, 'under_cap', (SELECT count(*) FROM capped t WHERE t.source = s.source)),
    (6, 'has_midpoint', (SELECT count(*) FROM capped t WHERE t.source = s.source AND salary_mid IS NOT NULL)),
    (7, 'unique_url', (SELECT count(*) FROM by_url t WHERE t.source = s.source)),
    (8, 'unique_title_company', (SELECT count(*) FROM postings t WHERE t.source = s.source))]) AS r
  FROM s)
SELECT source, r[1] AS stage_no, r[2] AS stage, r[3] AS rows,
       coalesce(lag(r[3]) OVER (PARTITION BY source ORDER BY r[1]) - r[3], 0) AS dropped
FROM c"""

EMPLOYER_NAMES_SQL = f"""WITH {CONFORMED_CTE},
c AS (SELECT {_company('company')} AS company, count(*) AS rows FROM conformed GROUP BY 1),
w AS (SELECT *, list_filter(regexp_split_to_array(lower(company), '[^\\p{{L}}\\p{{Nd}}]+'),
                            lambda x: x NOT IN ('ооо', 'ао', 'пао', 'inc', 'llc', 'gmbh')) AS words FROM c),
k AS (SELECT *, CASE WHEN array_to_string(words, '') = '' THEN '=' || company ELSE array_to_string(words, '') END AS k FROM w)
SELECT company, first_value(company) OVER (PARTITION BY k ORDER BY rows DESC, company) AS employer, rows,
       sum(rows) OVER (PARTITION BY k) AS employer_rows
FROM k"""
