"""Reference SQL (DuckDB dialect) for the IP block checks."""

IP_BLOCK_CONFLICTS_SQL = """SELECT a, b, c, list_sort(list(DISTINCT city_id) FILTER (WHERE city_id IS NOT NULL)) AS city_ids,
  count(*) AS n_rows, min(city_id) AS chosen_city
FROM ip_blocks GROUP BY a, b, c HAVING count(DISTINCT city_id) >= 2"""
