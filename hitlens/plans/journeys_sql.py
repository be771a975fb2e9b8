"""Reference SQL (DuckDB dialect) stating what each job over ``visit_hits`` returns."""

from .traffic_sql import UTC_DAY

VISITS_CTE = f"""stored AS (
  SELECT * EXCLUDE (rn), {UTC_DAY} AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, ts ORDER BY seq DESC) AS rn FROM visit_hits)
  WHERE rn = 1),
v AS (SELECT * REPLACE (coalesce(user_agent, '') AS user_agent) FROM stored WHERE ip <> ''),
f AS (SELECT *, CASE WHEN epoch_ms(ts) - epoch_ms(lag(ts) OVER w) <= 1800000 THEN 0 ELSE 1 END AS starts
      FROM v WINDOW w AS (PARTITION BY app_id, ip, user_agent ORDER BY ts)),
visits AS (SELECT *, sum(starts) OVER (PARTITION BY app_id, ip, user_agent ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit
           FROM f)"""

LANDING_CLICK_THROUGH_SQL = f"""WITH {VISITS_CTE},
s AS (SELECT app_id, CAST(date_trunc('week', min(day)) AS DATE) AS week,
             coalesce(bool_or(starts = 0 AND data_type = 'clickStream' AND click_div = 'div#buy-button'), false) AS clicked
      FROM visits GROUP BY app_id, ip, user_agent, visit)
SELECT app_id, week, count(*) AS sessions, count(*) FILTER (WHERE clicked) AS clicked,
       count(*) FILTER (WHERE clicked) / count(*) AS click_through
FROM s GROUP BY app_id, week"""

PAGE_FLOWS_SQL = f"""WITH {VISITS_CTE},
n AS (SELECT app_id, page, lead(page) OVER (PARTITION BY app_id, ip, user_agent, visit ORDER BY ts) AS next_page
      FROM visits WHERE data_type = 'pageStream'),
views AS (SELECT app_id, page, count(*) AS views FROM n GROUP BY ALL)
SELECT app_id, page, next_page, count(*) AS moves, count(*) / any_value(views) AS share
FROM n JOIN views USING (app_id, page) WHERE next_page IS NOT NULL GROUP BY app_id, page, next_page"""

CONVERSION_SOURCES_SQL = f"""WITH {VISITS_CTE},
a AS (SELECT app_id, ip, user_agent, ts,
             lower(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([A-Za-z0-9._-]+)', 2)) AS host
      FROM v WHERE regexp_matches(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([A-Za-z0-9._-]+)'))
SELECT c.app_id, c.ts, any_value(c.ip) AS ip, any_value(c.page) AS page,
       coalesce(arg_max(a.host, a.ts), '(direct)') AS referrer_host, max(a.ts) AS arrival_ts
FROM v c LEFT JOIN a ON a.app_id = c.app_id AND a.ip = c.ip AND a.user_agent = c.user_agent
                    AND a.ts <= c.ts AND epoch_ms(c.ts) - epoch_ms(a.ts) <= 2592000000
WHERE c.data_type = 'clickStream' AND c.click_div = 'div#buy-button' GROUP BY c.app_id, c.ts"""

VISITOR_RETENTION_SQL = f"""WITH {VISITS_CTE},
w AS (SELECT DISTINCT app_id, ip, CAST(date_trunc('week', day) AS DATE) AS week FROM stored WHERE ip <> ''),
c AS (SELECT *, min(week) OVER (PARTITION BY app_id, ip) AS cohort_week FROM w),
sizes AS (SELECT app_id, cohort_week, count(DISTINCT ip) AS cohort_size FROM c GROUP BY ALL)
SELECT app_id, cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_after, count(*) AS visitors,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM c JOIN sizes USING (app_id, cohort_week) GROUP BY app_id, cohort_week, weeks_after"""

CLICK_VIEWS_SQL = """WITH h AS (SELECT DISTINCT ON (seq) *, coalesce(user_agent, '') AS agent, coalesce(data_type = 'pageStream', false) AS is_view
  FROM visit_hits WHERE ip <> '')
SELECT c.seq AS click_seq, c.app_id, c.ts AS click_ts, c.page, c.click_div, max(v.m).seq AS view_seq, max(v.m).ts AS view_ts
FROM h c LEFT JOIN (SELECT *, {'ts': ts, 'seq': seq} AS m FROM h WHERE is_view) v
  ON v.app_id = c.app_id AND v.ip = c.ip AND v.agent = c.agent AND v.page = c.page
  AND v.ts BETWEEN c.ts - INTERVAL 30 MINUTE AND c.ts
WHERE NOT c.is_view GROUP BY ALL"""

FREQUENT_PAGE_PATHS_SQL = f"""WITH RECURSIVE {VISITS_CTE},
totals AS (SELECT app_id, sum(starts) AS total FROM visits GROUP BY app_id),
p AS (SELECT app_id, ip, user_agent, visit, page, ts, lag(ts) OVER (PARTITION BY app_id, ip, user_agent, visit, page ORDER BY ts) AS before
      FROM visits WHERE data_type = 'pageStream'),
g AS (SELECT app_id, ip, user_agent, visit, [page] AS path, ts FROM p WHERE before IS NULL
      UNION ALL
      SELECT g.app_id, g.ip, g.user_agent, g.visit, list_append(g.path, p.page), p.ts
      FROM g JOIN p ON p.app_id = g.app_id AND p.ip = g.ip AND p.user_agent = g.user_agent AND p.visit = g.visit
                   AND p.ts > g.ts AND (p.before IS NULL OR p.before <= g.ts)
      WHERE len(g.path) < 5)
SELECT app_id, path, count(*) AS sessions, count(*) / any_value(total) AS share
FROM g JOIN totals USING (app_id) WHERE len(path) > 1
GROUP BY app_id, path HAVING count(*) >= 5 AND count(*) / any_value(total) >= 0.01"""

VISITORS_ONLINE_SQL = """WITH h AS (SELECT DISTINCT app_id, ip, coalesce(user_agent, '') AS agent, ts FROM visit_hits WHERE ip <> ''),
f AS (SELECT *, CASE WHEN epoch_ms(ts) - epoch_ms(lag(ts) OVER w) <= 1800000 THEN 0 ELSE 1 END AS starts
      FROM h WINDOW w AS (PARTITION BY app_id, ip, agent ORDER BY ts)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY app_id, ip, agent ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM f),
s AS (SELECT app_id, ip, agent, date_trunc('minute', min(ts)) AS first, date_trunc('minute', max(ts)) AS last FROM n GROUP BY app_id, ip, agent, visit),
m AS (SELECT app_id, ip, agent, unnest(generate_series(first, last, INTERVAL 1 MINUTE)) AS minute FROM s)
SELECT app_id, minute, count(*) AS online FROM m GROUP BY app_id, minute"""

# The outcomes that visitor_return_likelihood predicts; the likelihood itself is learned.
RETURNED_SQL = f"""WITH {VISITS_CTE},
s AS (SELECT app_id, ip, user_agent, min(ts) AS session_start, max(ts) AS session_end FROM visits GROUP BY app_id, ip, user_agent, visit),
n AS (SELECT *, lead(session_start) OVER (PARTITION BY app_id, ip, user_agent ORDER BY session_start) AS next_start FROM s)
SELECT app_id, ip, user_agent, session_start,
       CASE WHEN (SELECT max(ts) FROM visit_hits) >= session_end + INTERVAL 7 DAY
            THEN coalesce(next_start <= session_end + INTERVAL 7 DAY, false) END AS returned
FROM n WHERE session_start >= TIMESTAMPTZ '2025-07-01 00:00:00+00'"""
