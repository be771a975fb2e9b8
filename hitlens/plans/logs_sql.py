"""Reference SQL (DuckDB dialect) for the usage-log jobs."""

PARSED_CTE = """parsed AS (
  SELECT t[6] AS user_id, TRY_CAST(d AS BIGINT) AS duration, t[1] AS y, t[2] AS m, t[3] AS dd
  FROM (SELECT t, substring(t[8], 1, length(t[8]) - 1) AS d
        FROM (SELECT string_split_regex(regexp_replace(value, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') AS t
              FROM activity_log)
        WHERE len(t) >= 8)
  WHERE regexp_full_match(d, '[0-9]+') AND TRY_CAST(d AS BIGINT) IS NOT NULL)"""

PARSE_ACTIVITY_LOG_SQL = f"WITH {PARSED_CTE} SELECT user_id, duration FROM parsed"

TIME_SPENT_SQL = f"WITH {PARSED_CTE} SELECT user_id, sum(duration)::BIGINT AS total FROM parsed GROUP BY user_id"

TIME_SPENT_DAILY_SQL = f"""WITH {PARSED_CTE}
SELECT user_id, day, sum(duration)::BIGINT AS total FROM (
  SELECT *, CASE WHEN regexp_full_match(y, '[0-9]+') AND regexp_full_match(m, '[0-9]+')
                      AND regexp_full_match(dd, '[0-9]+')
                 THEN CAST(try_strptime(y || '-' || m || '-' || dd, '%Y-%m-%d') AS DATE) END AS day
  FROM parsed) WHERE day IS NOT NULL GROUP BY ALL"""

TIME_SPENT_TSV_SQL = f"""WITH s AS ({TIME_SPENT_SQL}) SELECT user_id || chr(9) || CAST(total AS VARCHAR) AS value FROM s"""
