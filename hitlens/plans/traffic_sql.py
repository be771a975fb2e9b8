"""Reference SQL (DuckDB dialect) stating what each traffic job returns.

Each statement runs over views named like the input tables and is used by the tests
to check the Spark jobs.  The day of a timestamp is computed from epoch milliseconds
so that the statements do not depend on a session time zone.
"""

UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_ms(ts) / 86400000.0) AS INTEGER))"

STORED_HITS_CTE = f"""stored AS (
  SELECT * EXCLUDE (rn), {UTC_DAY} AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, ts ORDER BY seq DESC) AS rn FROM hits)
  WHERE rn = 1)"""

BROWSER_CASE = """CASE
  WHEN contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
       OR contains(lower(user_agent), 'spider') THEN 'Bot'
  WHEN contains(user_agent, 'Edg/') OR contains(user_agent, 'Edge/') OR contains(user_agent, 'EdgA/')
       OR contains(user_agent, 'EdgiOS/') THEN 'Edge'
  WHEN contains(user_agent, 'OPR/') OR contains(user_agent, 'Opera') THEN 'Opera'
  WHEN contains(user_agent, 'Chrome/') OR contains(user_agent, 'CriOS/') THEN 'Chrome'
  WHEN contains(user_agent, 'Firefox/') OR contains(user_agent, 'FxiOS/') THEN 'Firefox'
  WHEN contains(user_agent, 'MSIE') OR contains(user_agent, 'Trident/') THEN 'Internet Explorer'
  WHEN contains(user_agent, 'Safari/') THEN 'Safari'
  ELSE 'Unknown' END"""

OS_CASE = """CASE
  WHEN contains(user_agent, 'Windows') THEN 'Windows'
  WHEN contains(user_agent, 'Android') THEN 'Android'
  WHEN contains(user_agent, 'iPhone') OR contains(user_agent, 'iPad') OR contains(user_agent, 'iPod') THEN 'iOS'
  WHEN contains(user_agent, 'Mac OS X') THEN 'Mac OS X'
  WHEN contains(user_agent, 'CrOS') THEN 'Chrome OS'
  WHEN contains(user_agent, 'Linux') OR contains(user_agent, 'X11') THEN 'Linux'
  ELSE 'Unknown' END"""

HOST_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([A-Za-z0-9._-]+)"
HOST_CASE = f"""CASE WHEN referrer IS NULL OR referrer = '' THEN '(direct)'
  WHEN regexp_matches(referrer, '{HOST_PATTERN}') THEN lower(regexp_extract(referrer, '{HOST_PATTERN}', 2))
  ELSE '(invalid)' END"""


def _social(host: str) -> str:
    def one(d: str) -> str:
        return f"({host} = '{d}' OR ends_with({host}, '.{d}'))"
    return f"""CASE WHEN {one('friendbook.example')} THEN 'Friendbook'
  WHEN {one('chirpline.example')} OR {one('chl.example')} THEN 'Chirpline'
  WHEN {one('linkwork.example')} THEN 'Linkwork'
  WHEN {one('threadit.example')} THEN 'Threadit'
  WHEN {one('pinwall.example')} THEN 'Pinwall'
  WHEN {one('vidtube.example')} THEN 'Vidtube' END"""


OCTETS_CTE = """exact AS (SELECT a, b, c, min(city_id) AS city FROM ip_blocks WHERE city_id IS NOT NULL GROUP BY a, b, c),
fallback AS (SELECT a, b, arg_min(city, c) AS city FROM exact GROUP BY a, b),
located AS (
  SELECT h.*, coalesce(e.city, f.city) AS city_id,
         CASE WHEN e.city IS NOT NULL THEN 24 WHEN f.city IS NOT NULL THEN 16 END AS match_level
  FROM (SELECT *,
          CASE WHEN ok THEN TRY_CAST(p[1] AS INTEGER) END AS a,
          CASE WHEN ok THEN TRY_CAST(p[2] AS INTEGER) END AS b,
          CASE WHEN ok THEN TRY_CAST(p[3] AS INTEGER) END AS c
        FROM (SELECT *, coalesce(len(p) >= 3 AND regexp_full_match(p[1], '[0-9]+')
                        AND regexp_full_match(p[2], '[0-9]+') AND regexp_full_match(p[3], '[0-9]+'), false) AS ok
              FROM (SELECT *, string_split(ip, '.') AS p FROM stored))) h
  LEFT JOIN exact e ON h.a = e.a AND h.b = e.b AND h.c = e.c
  LEFT JOIN fallback f ON h.a = f.a AND h.b = f.b)"""

DAILY_PAGE_HITS_SQL = f"""WITH {STORED_HITS_CTE}
SELECT app_id, day, page, count(*) AS n FROM stored GROUP BY app_id, day, page"""

DAILY_BROWSER_HITS_SQL = f"""WITH {STORED_HITS_CTE}
SELECT app_id, day, {BROWSER_CASE} AS browser, count(*) AS n FROM stored GROUP BY ALL"""

DAILY_OS_HITS_SQL = f"""WITH {STORED_HITS_CTE}
SELECT app_id, day, {OS_CASE} AS os, count(*) AS n FROM stored GROUP BY ALL"""

DAILY_CITY_HITS_SQL = f"""WITH {STORED_HITS_CTE}, {OCTETS_CTE}
SELECT app_id, day, city_id, count(*) AS n FROM located WHERE city_id IS NOT NULL GROUP BY ALL"""

DAILY_REPORT_SQL = f"""WITH {STORED_HITS_CTE}, {OCTETS_CTE}
SELECT app_id, day, 'page' AS metric, page AS dim_value, count(*) AS n FROM stored GROUP BY ALL
UNION ALL SELECT app_id, day, 'browser', {BROWSER_CASE}, count(*) FROM stored GROUP BY ALL
UNION ALL SELECT app_id, day, 'os', {OS_CASE}, count(*) FROM stored GROUP BY ALL
UNION ALL SELECT app_id, day, 'city', CAST(city_id AS VARCHAR), count(*) FROM located
          WHERE city_id IS NOT NULL GROUP BY ALL"""

DAILY_REFERRER_HITS_SQL = f"""WITH {STORED_HITS_CTE}
SELECT app_id, day, {HOST_CASE} AS referrer_host, count(*) AS n FROM stored GROUP BY ALL"""

DAILY_SOCIAL_HITS_SQL = f"""WITH {STORED_HITS_CTE},
net AS (SELECT app_id, day, {_social('h')} AS social_network
        FROM (SELECT *, {HOST_CASE} AS h FROM stored))
SELECT app_id, day, social_network, count(*) AS n FROM net WHERE social_network IS NOT NULL GROUP BY ALL"""

DAILY_UNIQUE_VISITORS_SQL = f"""WITH {STORED_HITS_CTE}
SELECT app_id, day, count(DISTINCT CASE WHEN ip <> '' THEN ip END) AS visitors FROM stored GROUP BY ALL"""

ALL_TIME_BROWSER_TOTALS_SQL = f"""WITH {STORED_HITS_CTE}
SELECT app_id, {BROWSER_CASE} AS browser, count(*) AS n FROM stored GROUP BY ALL"""

PERIOD_STARTS = """(VALUES ('week'), ('month'), ('quarter'), ('half_year')) g(grain)"""

_PERIOD_CASE = """CASE grain WHEN 'day' THEN day
  WHEN 'week' THEN CAST(date_trunc('week', day) AS DATE)
  WHEN 'month' THEN CAST(date_trunc('month', day) AS DATE)
  WHEN 'quarter' THEN CAST(date_trunc('quarter', day) AS DATE)
  ELSE make_date(year(day), CASE WHEN month(day) <= 6 THEN 1 ELSE 7 END, 1) END"""

PERIOD_REPORT_SQL = f"""WITH daily AS ({DAILY_REPORT_SQL.replace('WITH ', 'WITH ', 1)})
SELECT app_id, grain, {_PERIOD_CASE} AS period_start, metric, dim_value, CAST(sum(n) AS BIGINT) AS n
FROM daily CROSS JOIN {PERIOD_STARTS} GROUP BY ALL"""

PERIOD_UNIQUE_VISITORS_SQL = f"""WITH {STORED_HITS_CTE}
SELECT app_id, grain, {_PERIOD_CASE} AS period_start,
       count(DISTINCT CASE WHEN ip <> '' THEN ip END) AS visitors
FROM stored CROSS JOIN (VALUES ('day'), ('week'), ('month'), ('quarter'), ('half_year')) g(grain)
GROUP BY ALL"""

GEOLOCATE_HITS_SQL = f"""WITH {STORED_HITS_CTE}, {OCTETS_CTE}
SELECT app_id, ts, ip, city_id, match_level FROM located"""

CITY_MISSES_SQL = f"""WITH {STORED_HITS_CTE}, {OCTETS_CTE}
SELECT app_id, day, count(*) AS hits, count(*) FILTER (WHERE city_id IS NULL) AS misses
FROM located GROUP BY ALL"""

DAILY_COUNTRY_HITS_SQL = f"""WITH {STORED_HITS_CTE}, {OCTETS_CTE}
SELECT l.app_id, l.day, ci.country_id, co.name AS country, count(*) AS n
FROM located l JOIN cities ci ON l.city_id = ci.city_id JOIN countries co ON ci.country_id = co.country_id
GROUP BY ALL"""

HITS_TIME_KEYS_SQL = f"""SELECT seq, app_id, ts, {UTC_DAY} AS day,
  CAST(floor(epoch_ms(ts) / 600000.0) AS BIGINT) AS bucket,
  CAST(epoch_ms(ts) - floor(epoch_ms(ts) / 600000.0) * 600000 AS BIGINT) AS offset_ms,
  CAST(year({UTC_DAY}) AS VARCHAR) || '0' || CAST(month({UTC_DAY}) - 1 AS VARCHAR) || '0'
    || CAST(day({UTC_DAY}) AS VARCHAR) AS legacy_day
FROM hits"""

HITS_USER_AGENT_SQL = f"""SELECT seq, user_agent, {BROWSER_CASE} AS browser, {OS_CASE} AS os FROM hits"""

HITS_REFERRER_SQL = f"""SELECT seq, referrer, h AS referrer_host, {_social('h')} AS social_network
FROM (SELECT *, {HOST_CASE} AS h FROM hits)"""

SPLIT_PAGE_VIEWS_SQL = f"""WITH {STORED_HITS_CTE}
SELECT app_id, ip, page, ts FROM stored WHERE data_type = 'pageStream'"""

SPLIT_CLICKS_SQL = f"""WITH {STORED_HITS_CTE}
SELECT app_id, ip, page, ts, click_div FROM stored WHERE data_type IS DISTINCT FROM 'pageStream'"""

TEN_MINUTE_HITS_SQL = f"""WITH {STORED_HITS_CTE}
SELECT app_id, make_timestamp(CAST(floor(epoch_ms(ts) / 600000.0) AS BIGINT) * 600000000) AS bucket_start,
       count(*) AS n, count(*) FILTER (WHERE data_type = 'pageStream') AS page_views
FROM stored GROUP BY ALL"""

TOP_PAGES_SQL = f"""WITH {STORED_HITS_CTE},
m AS (SELECT app_id, CAST(date_trunc('month', day) AS DATE) AS month, page, count(*) AS n FROM stored GROUP BY ALL)
SELECT app_id, month, position, page, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY app_id, month ORDER BY n DESC, page ASC) AS INTEGER) AS position
  FROM m) WHERE position <= 10"""

TOP_REFERRER_HOSTS_SQL = f"""WITH {STORED_HITS_CTE},
m AS (SELECT app_id, {HOST_CASE} AS referrer_host, count(*) AS n FROM stored GROUP BY ALL)
SELECT app_id, position, referrer_host, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY app_id ORDER BY n DESC, referrer_host ASC) AS INTEGER) AS position
  FROM m) WHERE position <= 10"""

CLICK_DIV_COUNTS_SQL = f"""WITH {STORED_HITS_CTE}
SELECT app_id, day, page, coalesce(click_div, '') AS click_div, count(*) AS n
FROM stored WHERE data_type = 'clickStream' GROUP BY ALL"""

DAILY_SITE_SUMMARY_SQL = f"""WITH {STORED_HITS_CTE}
SELECT app_id, day, count(*) AS hits,
  count(*) FILTER (WHERE data_type = 'pageStream') AS page_views,
  count(*) FILTER (WHERE data_type IS DISTINCT FROM 'pageStream') AS clicks,
  count(DISTINCT CASE WHEN ip <> '' THEN ip END) AS visitors,
  count(*) FILTER (WHERE contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                   OR contains(lower(user_agent), 'spider')) AS bot_hits,
  count(DISTINCT page) AS pages
FROM stored GROUP BY ALL"""

NEW_VS_RETURNING_VISITORS_SQL = f"""WITH {STORED_HITS_CTE},
v AS (SELECT DISTINCT app_id, ip, day FROM stored WHERE ip <> ''),
f AS (SELECT app_id, ip, min(day) AS first_day FROM v GROUP BY ALL)
SELECT app_id, day, count(*) FILTER (WHERE day = first_day) AS new_visitors,
       count(*) FILTER (WHERE day > first_day) AS returning_visitors
FROM v JOIN f USING (app_id, ip) GROUP BY ALL"""

HIT_QUALITY_REPORT_SQL = f"""WITH d AS (SELECT *, {UTC_DAY} AS day FROM hits)
SELECT app_id, day, count(*) AS n_rows,
  count(*) - count(DISTINCT seq) AS repeated_rows,
  count(DISTINCT seq) - count(DISTINCT ts) AS same_ms_rows,
  count(*) FILTER (WHERE epoch_ms(ts) = 0) AS zero_time,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(ip, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
      AND TRY_CAST(string_split(ip, '.')[1] AS INTEGER) BETWEEN 0 AND 255
      AND TRY_CAST(string_split(ip, '.')[2] AS INTEGER) BETWEEN 0 AND 255
      AND TRY_CAST(string_split(ip, '.')[3] AS INTEGER) BETWEEN 0 AND 255
      AND TRY_CAST(string_split(ip, '.')[4] AS INTEGER) BETWEEN 0 AND 255, false)) AS bad_ip,
  count(*) FILTER (WHERE user_agent IS NULL OR user_agent = '') AS no_agent,
  count(*) FILTER (WHERE data_type IS NULL OR data_type NOT IN ('pageStream', 'clickStream')) AS odd_type
FROM d GROUP BY ALL"""

LOAD_HITS_SQL = f"""WITH {STORED_HITS_CTE}
SELECT seq, app_id, ts, ip, page, data_type, click_div, header, user_agent, referrer, day,
  CAST(floor(epoch_ms(ts) / 600000.0) AS BIGINT) AS bucket,
  CAST(epoch_ms(ts) - floor(epoch_ms(ts) / 600000.0) * 600000 AS BIGINT) AS offset_ms,
  CAST(year(day) AS VARCHAR) || '0' || CAST(month(day) - 1 AS VARCHAR) || '0' || CAST(day(day) AS VARCHAR) AS legacy_day
FROM stored"""

SCAN_HITS_SQL = f"""WITH {STORED_HITS_CTE}
SELECT seq, app_id, ts, ip, page, data_type, click_div, header, user_agent, referrer FROM stored
WHERE (app_id = '0827305519' OR app_id = (SELECT min(app_id) FROM hits WHERE app_id <> '0827305519'))
  AND day BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"""

WEEKLY_REFERRER_TRENDS_SQL = f"""WITH {STORED_HITS_CTE},
w AS (SELECT app_id, CAST(date_trunc('week', day) AS DATE) AS week, {HOST_CASE} AS referrer_host, count(*) AS n
      FROM stored GROUP BY ALL)
SELECT w.app_id, w.week, w.referrer_host, w.n, coalesce(p.n, 0) AS previous_n, w.n - coalesce(p.n, 0) AS change
FROM w LEFT JOIN w p ON p.app_id = w.app_id AND p.referrer_host = w.referrer_host AND p.week + 7 = w.week"""

SESSIONS_CTE = f"""{STORED_HITS_CTE},
v AS (SELECT app_id, ip, coalesce(user_agent, '') AS user_agent, ts, page FROM stored WHERE ip <> ''),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_ms(ts) - epoch_ms(lag(ts) OVER w) > 1800000
                     THEN 1 ELSE 0 END AS st
      FROM v WINDOW w AS (PARTITION BY app_id, ip, user_agent ORDER BY ts)),
g AS (SELECT *, sum(st) OVER (PARTITION BY app_id, ip, user_agent ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
      FROM f),
sessions AS (SELECT app_id, ip, user_agent, min(ts) AS session_start, max(ts) AS session_end, count(*) AS hits,
                    arg_min(page, ts) AS entry_page, arg_max(page, ts) AS exit_page
             FROM g GROUP BY app_id, ip, user_agent, sid)"""

VISITOR_SESSIONS_SQL = f"""WITH {SESSIONS_CTE}
SELECT app_id, ip, user_agent, session_start, session_end, hits, entry_page, exit_page FROM sessions"""

SESSION_ENTRY_PAGES_SQL = f"""WITH {SESSIONS_CTE}
SELECT app_id, (DATE '1970-01-01' + CAST(floor(epoch_ms(session_start) / 86400000.0) AS INTEGER)) AS day,
       entry_page, count(*) AS sessions, sum(hits)::BIGINT AS hits, count(*) FILTER (WHERE hits = 1) AS bounces
FROM sessions GROUP BY ALL"""
