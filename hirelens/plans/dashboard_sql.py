"""Reference SQL (DuckDB) for the dashboard jobs in ``dashboard.py``.

``ANALYSIS_CTE`` repairs the stored board exactly as ``analysis_rows`` does;
every chart's constant is a small aggregate over it.
"""

from __future__ import annotations

from hirelens.functions.fields import SKILL_STOP_WORDS
from hirelens.plans.feeds_sql import MERGE_POSTINGS_SQL, _bound, _location, _mid, _q, _strip
from hirelens.functions.text import WS


def _specialty(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR length({_strip(c)}) = 0 OR lower({_strip(c)}) = 'nan' THEN 'Unknown' ELSE {_strip(c)} END"


def _tokens(s: str) -> str:
    """Skill tokens of ``s`` in text order, as ``skill_tokens`` builds them."""
    stops = ", ".join(_q(w) for w in SKILL_STOP_WORDS)
    parts = f"regexp_split_to_array(lower(coalesce({s}, '')), '[,;|/' || chr(10) || ']+')"
    squash = _strip(f"regexp_replace(p, {_q(WS + '+')}, ' ', 'g')")
    return (
        f"list_filter(list_transform({parts}, lambda p: {squash}), "
        f"lambda t: length(t) >= 3 AND length(t) <= 39 AND t NOT IN ({stops}))"
    )


BOARD_CTE = """b0 AS (SELECT DISTINCT ON (url) * FROM board)"""

TRANSLATED_CTE = f"""{BOARD_CTE},
loc AS (SELECT raw, min(name) AS name FROM location_names GROUP BY raw),
tr AS (SELECT b0.* REPLACE ({_location('b0.location')} AS location) FROM b0),
translated AS (SELECT tr.*, coalesce(loc.name, tr.location) AS loc_en FROM tr LEFT JOIN loc ON tr.location = loc.raw)"""

ANALYSIS_CTE = f"""{TRANSLATED_CTE},
analysis AS (
  SELECT url, source, title, company, location, loc_en, salary_min, salary_max,
         coalesce({_bound('salary_mid')}, {_mid(_bound('salary_min'), _bound('salary_max'))}) AS salary_mid,
         coalesce(skills, '') AS skills, {_specialty('specialty')} AS specialty, published_at
  FROM translated
  WHERE coalesce({_bound('salary_mid')}, {_mid(_bound('salary_min'), _bound('salary_max'))}) IS NOT NULL
)"""

ANALYSIS_ROWS_SQL = f"WITH {ANALYSIS_CTE} SELECT * FROM analysis"

TRANSLATE_LOCATION_SQL = f"WITH {TRANSLATED_CTE} SELECT url, location, loc_en FROM translated"

TOKENIZE_SKILLS_SQL = f"""WITH {BOARD_CTE},
t AS (SELECT url, {_tokens('skills')} AS toks FROM b0)
SELECT url, CAST(p - 1 AS INTEGER) AS pos, toks[p] AS token FROM t, range(1, len(toks) + 1) r(p)"""

TRIM_SALARY_OUTLIERS_SQL = f"""WITH {BOARD_CTE},
b AS (SELECT url, {_bound('salary_mid')} AS m FROM b0),
c AS (SELECT quantile_cont(m, 0.995) AS cap FROM b)
SELECT url, cap FROM b, c WHERE m IS NULL OR m <= cap"""

FILTER_DOMAIN_SQL = f"""WITH {ANALYSIS_CTE}
SELECT specialty, CAST(row_number() OVER (ORDER BY specialty) AS INTEGER) AS rank,
       (SELECT min(salary_mid) FROM analysis) AS lo, (SELECT max(salary_mid) FROM analysis) AS hi
FROM (SELECT DISTINCT specialty FROM analysis)"""

SUMMARY_KPIS_SQL = f"""WITH {ANALYSIS_CTE}
SELECT count(*) AS rows, quantile_cont(salary_mid, 0.5) AS median_salary, count(DISTINCT specialty) AS specialties,
       count(DISTINCT loc_en) AS locations FROM analysis"""


def _top(key: str, k: int = 12) -> str:
    return f"""top_{key} AS (
  SELECT {key}, count(*) AS count FROM analysis GROUP BY {key} ORDER BY count DESC, {key} LIMIT {k}
)"""


TOP_LOCATIONS_SQL = f"""WITH {ANALYSIS_CTE}, {_top('loc_en')}
SELECT loc_en AS location, count, CAST(row_number() OVER (ORDER BY count DESC, loc_en) AS INTEGER) AS rank FROM top_loc_en"""

TOP_SPECIALTIES_SQL = f"""WITH {ANALYSIS_CTE}, {_top('specialty')}
SELECT specialty, count, CAST(row_number() OVER (ORDER BY count DESC, specialty) AS INTEGER) AS rank FROM top_specialty"""

MEDIAN_BY_TOP_LOCATION_SQL = f"""WITH {ANALYSIS_CTE}, {_top('loc_en')},
m AS (SELECT loc_en, quantile_cont(salary_mid, 0.5) AS median FROM analysis
      WHERE loc_en IN (SELECT loc_en FROM top_loc_en) GROUP BY loc_en)
SELECT loc_en AS location, median, CAST(row_number() OVER (ORDER BY median, loc_en) AS INTEGER) AS rank FROM m"""


def _box(key: str, alias: str) -> str:
    return f"""WITH {ANALYSIS_CTE}, {_top(key)}
SELECT {key} AS {alias}, min(salary_mid) AS min, quantile_cont(salary_mid, 0.25) AS q1,
       quantile_cont(salary_mid, 0.5) AS median, quantile_cont(salary_mid, 0.75) AS q3, max(salary_mid) AS max
FROM analysis WHERE {key} IN (SELECT {key} FROM top_{key}) GROUP BY {key}"""


SALARY_BOX_BY_LOCATION_SQL = _box("loc_en", "location")
SALARY_BOX_BY_SPECIALTY_SQL = _box("specialty", "specialty")

TOP_SPECIALTIES_BY_MEDIAN_SQL = f"""WITH {ANALYSIS_CTE},
m AS (SELECT specialty, quantile_cont(salary_mid, 0.5) AS median FROM analysis GROUP BY specialty
      ORDER BY median DESC, specialty LIMIT 12)
SELECT specialty, median, CAST(row_number() OVER (ORDER BY median, specialty) AS INTEGER) AS rank FROM m"""

TOKENS_CTE = f"""toks AS (SELECT a.*, unnest({_tokens('a.skills')}) AS skill FROM analysis a)"""

TOP_SKILLS_SQL = f"""WITH {ANALYSIS_CTE}, {TOKENS_CTE},
c AS (SELECT skill, count(*) AS count FROM toks GROUP BY skill ORDER BY count DESC, skill LIMIT 15)
SELECT skill, count, CAST(row_number() OVER (ORDER BY count DESC, skill) AS INTEGER) AS rank FROM c"""

SALARY_BY_SOURCE_SQL = f"""WITH {ANALYSIS_CTE}
SELECT source, count(*) AS rows, quantile_cont(salary_mid, 0.25) AS q1, quantile_cont(salary_mid, 0.5) AS median,
       quantile_cont(salary_mid, 0.75) AS q3,
       sum(CASE WHEN coalesce(salary_min > 0 OR salary_max > 0, false) THEN 1 ELSE 0 END) / count(*) AS priced_share
FROM analysis GROUP BY source"""

SPECIALTY_BY_LOCATION_SQL = f"""WITH {ANALYSIS_CTE}
SELECT loc_en, specialty, count(*) AS rows, quantile_cont(salary_mid, 0.5) AS median FROM analysis GROUP BY ALL"""

SKILLS_BY_SPECIALTY_SQL = f"""WITH {ANALYSIS_CTE}, {TOKENS_CTE},
c AS (SELECT specialty, skill, count(*) AS count FROM toks GROUP BY ALL)
SELECT specialty, skill, count,
       CAST(row_number() OVER (PARTITION BY specialty ORDER BY count DESC, skill) AS INTEGER) AS rank
FROM c QUALIFY rank <= 15"""

SKILL_PAIRS_SQL = f"""WITH {ANALYSIS_CTE},
d AS (SELECT DISTINCT url, unnest({_tokens('skills')}) AS skill FROM analysis)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
FROM d a JOIN d b ON a.url = b.url AND a.skill < b.skill GROUP BY ALL"""

COMPANY_HIRING_RANKING_SQL = f"""WITH {ANALYSIS_CTE},
g AS (SELECT company, count(*) AS postings, quantile_cont(salary_mid, 0.5) AS median,
             count(DISTINCT specialty) AS specialties FROM analysis GROUP BY company)
SELECT *, row_number() OVER (ORDER BY postings DESC, company) AS rank FROM g"""

SALARY_BANDS_SQL = f"""WITH {ANALYSIS_CTE}
SELECT CAST(floor(salary_mid / 25000.0) * 25000.0 AS DOUBLE) AS band_lo, count(*) AS rows FROM analysis GROUP BY 1"""

LOCATION_PAY_INDEX_SQL = f"""WITH {ANALYSIS_CTE}
SELECT loc_en, count(*) AS rows, quantile_cont(salary_mid, 0.5) AS median,
       quantile_cont(salary_mid, 0.5) / (SELECT quantile_cont(salary_mid, 0.5) FROM analysis) AS pay_index
FROM analysis GROUP BY loc_en"""

SPECIALTY_SHARE_BY_SOURCE_SQL = f"""WITH {ANALYSIS_CTE},
g AS (SELECT source, specialty, count(*) AS rows FROM analysis GROUP BY ALL)
SELECT source, specialty, rows, rows / sum(rows) OVER (PARTITION BY source) AS share FROM g"""

DATED_CTE = """m AS (SELECT *, CASE WHEN regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     THEN CAST(date_trunc('month', CAST(try_strptime(published_at, '%Y-%m-%d') AS DATE)) AS DATE) END AS month
      FROM analysis)"""

MONTHLY_SPECIALTY_SALARY_SQL = f"""WITH {ANALYSIS_CTE},
{DATED_CTE}
SELECT month, specialty, count(*) AS rows, quantile_cont(salary_mid, 0.5) AS median
FROM m WHERE month IS NOT NULL GROUP BY ALL"""

SKILL_TRENDS_SQL = f"""WITH {ANALYSIS_CTE},
{DATED_CTE},
n AS (SELECT month, count(*) AS n FROM m WHERE month IS NOT NULL GROUP BY month),
has AS (SELECT DISTINCT url, month, unnest({_tokens('skills')}) AS skill FROM m WHERE month IS NOT NULL),
c AS (SELECT month, skill, count(*) AS postings FROM has GROUP BY ALL),
cells AS (SELECT month, skill FROM c UNION SELECT CAST(month + INTERVAL 1 MONTH AS DATE), skill FROM c)
SELECT cells.month, cells.skill, coalesce(c.postings, 0) AS postings, coalesce(c.postings, 0) / n.n AS share,
       coalesce(c.postings, 0) / n.n - coalesce(b.postings, 0) / nb.n AS change
FROM cells JOIN n USING (month) LEFT JOIN c ON c.month = cells.month AND c.skill = cells.skill
LEFT JOIN c b ON b.month = cells.month - INTERVAL 1 MONTH AND b.skill = cells.skill
LEFT JOIN n nb ON nb.month = cells.month - INTERVAL 1 MONTH"""

DASHBOARD_REPORT_SQL = f"""WITH {ANALYSIS_CTE}, {TOKENS_CTE}, {_top('loc_en')}, {_top('specialty')},
kpi AS (SELECT count(*) AS rows, quantile_cont(salary_mid, 0.5) AS median_salary,
               count(DISTINCT specialty) AS specialties, count(DISTINCT loc_en) AS locations FROM analysis),
box_l AS (SELECT loc_en AS label, min(salary_mid) AS min, quantile_cont(salary_mid, 0.25) AS q1,
                 quantile_cont(salary_mid, 0.5) AS median, quantile_cont(salary_mid, 0.75) AS q3, max(salary_mid) AS max
          FROM analysis WHERE loc_en IN (SELECT loc_en FROM top_loc_en) GROUP BY loc_en),
box_s AS (SELECT specialty AS label, min(salary_mid) AS min, quantile_cont(salary_mid, 0.25) AS q1,
                 quantile_cont(salary_mid, 0.5) AS median, quantile_cont(salary_mid, 0.75) AS q3, max(salary_mid) AS max
          FROM analysis WHERE specialty IN (SELECT specialty FROM top_specialty) GROUP BY specialty),
med_s AS (SELECT specialty AS label, quantile_cont(salary_mid, 0.5) AS median FROM analysis GROUP BY specialty
          ORDER BY median DESC, specialty LIMIT 12),
sk AS (SELECT skill AS label, count(*) AS count FROM toks GROUP BY skill ORDER BY count DESC, skill LIMIT 15)
SELECT 'kpi' AS section, label, 'value' AS metric, value FROM (
  SELECT unnest(['rows', 'median_salary', 'specialties', 'locations']) AS label,
         unnest([CAST(rows AS DOUBLE), median_salary, CAST(specialties AS DOUBLE), CAST(locations AS DOUBLE)]) AS value
  FROM kpi WHERE rows > 0)
UNION ALL SELECT 'top_locations', loc_en, 'count', CAST(count AS DOUBLE) FROM top_loc_en
UNION ALL SELECT 'top_specialties', specialty, 'count', CAST(count AS DOUBLE) FROM top_specialty
UNION ALL SELECT 'median_by_location', loc_en, 'median', quantile_cont(salary_mid, 0.5) FROM analysis
  WHERE loc_en IN (SELECT loc_en FROM top_loc_en) GROUP BY loc_en
UNION ALL SELECT 'median_by_specialty', label, 'median', median FROM med_s
UNION ALL SELECT 'box_by_location', label, metric, value FROM box_l
  UNPIVOT (value FOR metric IN (min, q1, median, q3, max))
UNION ALL SELECT 'box_by_specialty', label, metric, value FROM box_s
  UNPIVOT (value FOR metric IN (min, q1, median, q3, max))
UNION ALL SELECT 'top_skills', label, 'count', CAST(count AS DOUBLE) FROM sk"""

SKILL_SALARY_PREMIUM_SQL = f"""WITH {ANALYSIS_CTE},
p AS (SELECT url, salary_mid, list_distinct({_tokens('skills')}) AS toks FROM analysis),
t AS (SELECT url, salary_mid, unnest(toks) AS skill FROM p),
s AS (SELECT skill, count(*) AS postings, quantile_cont(salary_mid, 0.5) AS median_with FROM t GROUP BY skill),
w AS (SELECT s.skill, s.postings, s.median_with,
       (SELECT quantile_cont(p.salary_mid, 0.5) FROM p WHERE NOT list_contains(p.toks, s.skill)) AS median_without
       FROM s)
SELECT *, CASE WHEN median_without <> 0 THEN median_with / median_without END AS premium FROM w"""

SALARY_CUBE_SQL = f"""WITH {ANALYSIS_CTE}
SELECT concat_ws(',', CASE WHEN grouping(source) = 0 THEN 'source' END, CASE WHEN grouping(specialty) = 0 THEN 'specialty' END,
                 CASE WHEN grouping(loc_en) = 0 THEN 'loc_en' END) AS level,
       source, specialty, loc_en, count(*) AS postings, quantile_cont(salary_mid, 0.5) AS median
FROM analysis GROUP BY CUBE (source, specialty, loc_en) HAVING count(*) > 0"""


def _search_terms(text: str) -> str:
    return f"list_filter(regexp_split_to_array(lower({text}), {_q(f'(?:{WS}|[,;|/()])+')}), lambda t: t <> '')"


POSTING_SEARCH_SQL = f"""WITH asked AS (
  SELECT search, unnest(list_distinct({_search_terms('search')})) AS term
  FROM (SELECT unnest(['Data Scientist', 'Аналитик данных', 'Backend разработчик', 'C++', 'Node.js', 'React Native']) AS search)),
texts AS (SELECT url, title, {_search_terms("coalesce(title, '') || ' ' || coalesce(skills, '')")} AS terms FROM board),
size AS (SELECT count(*) AS n_all, avg(len(terms)) AS mean FROM texts),
held AS (SELECT url, title, len(terms) AS size, unnest(terms) AS term FROM texts),
f AS (SELECT url, title, size, term, count(*) AS f FROM held GROUP BY ALL),
n AS (SELECT term, count(*) AS n FROM f GROUP BY term),
scores AS (
  SELECT search, url, title, round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean))), 6) AS score
  FROM asked JOIN f USING (term) JOIN n USING (term), size GROUP BY ALL)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, url) AS INTEGER) AS rank, url, title, score
FROM scores QUALIFY rank <= 10"""


#: The report with the merge's result in place of the stored board.
DASHBOARD_FROM_FEEDS_SQL = DASHBOARD_REPORT_SQL.replace("WITH ", f"WITH board AS ({MERGE_POSTINGS_SQL}), ", 1)

# Compares all postings that share a three-word window.
NEAR_DUPLICATE_POSTINGS_SQL = f"""WITH {ANALYSIS_CTE},
w AS (SELECT url, list_filter(regexp_split_to_array(lower(concat_ws(' ', coalesce(title, ''), skills)), '\\s+'), lambda x: x <> '') AS ws FROM analysis),
s AS (SELECT url, unnest(list_distinct(CASE WHEN len(ws) < 3 THEN [array_to_string(ws, ' ')]
  ELSE list_transform(range(1, len(ws) - 1), lambda i: array_to_string(ws[i:i + 2], ' ')) END)) AS shingle FROM w),
n AS (SELECT url, count(*) AS n FROM s GROUP BY url),
c AS (SELECT a.url AS url_a, b.url AS url_b, count(*) AS common FROM s a JOIN s b ON a.shingle = b.shingle AND a.url < b.url GROUP BY ALL)
SELECT url_a, url_b, common / (na.n + nb.n - common) AS similarity FROM c JOIN n na ON na.url = url_a JOIN n nb ON nb.url = url_b
WHERE common / (na.n + nb.n - common) >= 0.8"""
