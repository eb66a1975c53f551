"""Reference SQL (DuckDB) for the landing jobs in ``landing.py`` that need no HTML or XML parser."""

from __future__ import annotations

QUEUE_DETAIL_LINKS_SQL = """WITH p AS (SELECT DISTINCT ON (seq) seq, body FROM payloads WHERE kind = 'listing'),
ids AS (SELECT seq, regexp_extract_all(body, '/vacancy/([0-9]+)/', 1) AS ids FROM p),
occ AS (SELECT seq, ids[i] AS id, i FROM ids, range(1, len(ids) + 1) r(i)),
page_first AS (SELECT seq, id, min(i) AS i FROM occ GROUP BY seq, id),
links AS (SELECT 'https://job-portal.example/vacancy/' || id || '/' AS url, seq,
                 CAST(row_number() OVER (PARTITION BY seq ORDER BY i) - 1 AS INTEGER) AS pos FROM page_first),
firsts AS (SELECT * FROM links QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq, pos) = 1)
SELECT url, seq, pos FROM firsts
WHERE regexp_replace(url, '/$', '') NOT IN
  (SELECT regexp_replace(link, '/$', '') FROM detail_feed WHERE link IS NOT NULL)"""

UPSERT_DETAIL_BATCH_SQL = """SELECT seq, title, company, salary_min, salary_max, region, skills_req, link, salary_text
FROM detail_feed QUALIFY row_number() OVER (PARTITION BY link ORDER BY seq DESC) = 1"""

LINK_FETCH_HISTORY_SQL = """WITH d AS (SELECT DISTINCT ON (seq) * FROM payloads WHERE kind = 'detail')
SELECT url, count(*) AS fetches, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       count(DISTINCT coalesce(body, '')) AS versions, max(seq) AS latest_seq
FROM d GROUP BY url"""

PAYLOAD_QUALITY_SQL = """WITH d AS (SELECT DISTINCT ON (seq) * FROM payloads),
m AS (SELECT *, max(fetched_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d),
r AS (SELECT source, kind, count(*) AS n FROM payloads GROUP BY ALL),
g AS (SELECT source, kind, count(*) AS payloads,
             sum(CASE WHEN coalesce(length(body), 0) = 0 THEN 1 ELSE 0 END)::BIGINT AS empty,
             sum(CASE WHEN fetched_at < prior THEN 1 ELSE 0 END)::BIGINT AS late
      FROM m GROUP BY ALL)
SELECT g.source, g.kind, g.payloads, r.n - g.payloads AS repeats, g.empty, g.late FROM g JOIN r USING (source, kind)"""

STREAM_DAILY_FETCH_COUNTS_SQL = """WITH d AS (SELECT DISTINCT ON (seq) * FROM payloads)
SELECT source, CAST(fetched_at AS DATE) AS day, count(*) AS payloads,
       sum(coalesce(strlen(body), 0))::BIGINT AS bytes
FROM d GROUP BY ALL"""

STREAM_LATE_ARRIVALS_SQL = """WITH d AS (SELECT DISTINCT ON (seq) * FROM payloads),
m AS (SELECT *, max(fetched_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d),
f AS (SELECT CAST(fetched_at AS DATE) AS day, coalesce(fetched_at < prior - INTERVAL 2 DAY, false) AS late FROM m)
SELECT day, sum(CASE WHEN late THEN 0 ELSE 1 END)::BIGINT AS on_time, sum(CASE WHEN late THEN 1 ELSE 0 END)::BIGINT AS late
FROM f GROUP BY day"""

PAGE_AGE_AT_LISTING_SQL = r"""
WITH p AS (SELECT DISTINCT ON (seq) * FROM payloads),
listed AS (
  SELECT DISTINCT seq, fetched_at AS listed_at, unnest(regexp_extract_all(body, '/vacancy/([0-9]+)/', 1)) AS id
  FROM p WHERE kind = 'listing'),
pages AS (
  SELECT regexp_replace(url, '/$', '') AS page, fetched_at, max(seq) AS seq FROM p WHERE kind = 'detail' GROUP BY ALL)
SELECT l.seq, 'https://job-portal.example/vacancy/' || id || '/' AS url, listed_at, d.seq AS page_seq, d.fetched_at AS page_fetched_at,
  (epoch_us(listed_at) - epoch_us(d.fetched_at)) // 86400000000 AS age_days
FROM listed l ASOF LEFT JOIN pages d ON 'https://job-portal.example/vacancy/' || id = d.page AND l.listed_at >= d.fetched_at
"""

POSTING_LIFETIMES_SQL = r"""
WITH p AS (SELECT DISTINCT ON (seq) * FROM payloads WHERE kind IN ('detail', 'listing')),
seen AS (
  SELECT DISTINCT seq, fetched_at, unnest(regexp_extract_all(CASE kind WHEN 'detail' THEN url ELSE body END, '/vacancy/([0-9]+)/', 1)) AS id
  FROM p),
marked AS (
  SELECT *, CASE WHEN fetched_at - lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, seq) <= INTERVAL 30 DAYS THEN 0 ELSE 1 END AS opens
  FROM seen),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY fetched_at, seq) AS period FROM marked)
SELECT 'https://job-portal.example/vacancy/' || id || '/' AS link, period::BIGINT AS period, min(fetched_at) AS first_seen,
  max(fetched_at) AS last_seen, count(*) AS sightings,
  CASE WHEN (SELECT max(fetched_at) FROM p) > max(fetched_at) + INTERVAL 30 DAYS THEN max(fetched_at) + INTERVAL 30 DAYS END AS closed_at
FROM numbered GROUP BY id, period
"""
