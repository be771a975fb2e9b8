"""Reference SQL (DuckDB dialect) stating what the account, post and follow-graph jobs
return; used by the tests to check the Spark jobs."""

from .logs_sql import TIME_SPENT_SQL

WEAK_PASSWORDS_SQL = """SELECT user_id, name, email FROM users
WHERE password IS NULL OR strlen(password) < 4"""

REVERSE_EDGES_SQL = "SELECT dst AS user_id, src AS follower_id FROM follows"

DISTINCT_FOLLOWS_SQL = "SELECT DISTINCT src, dst FROM follows"

FOLLOWERS_INDEX_SQL = "SELECT DISTINCT dst AS user_id, src AS follower_id FROM follows"

FOLLOWER_COUNTS_SQL = """SELECT u.user_id, count(DISTINCT f.src) AS n
FROM users u LEFT JOIN follows f ON f.dst = u.user_id GROUP BY u.user_id"""

FOLLOWING_COUNTS_SQL = """SELECT u.user_id, count(DISTINCT f.dst) AS n
FROM users u LEFT JOIN follows f ON f.src = u.user_id GROUP BY u.user_id"""

MUTUAL_FOLLOWS_SQL = """SELECT DISTINCT x.src AS user_a, x.dst AS user_b
FROM follows x JOIN follows y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst"""

LIST_RELATIONS_SQL = """SELECT DISTINCT src AS user_id, '->' AS relation, dst AS other_id FROM follows
WHERE src IN (SELECT user_id FROM users)
UNION ALL
SELECT DISTINCT dst, '<-', src FROM follows WHERE dst IN (SELECT user_id FROM users)"""

LOOKUP_USERS_SQL = """SELECT p.user_id, u.user_id IS NOT NULL AS found, u.name, u.email, u.post_count
FROM posts p LEFT JOIN users u ON u.user_id = p.user_id"""

TAG_KEYWORD_AUTHORS_SQL = """WITH m AS (
  SELECT user_id, count(*) AS n FROM posts WHERE contains(lower(text), 'hamlet') GROUP BY user_id)
SELECT coalesce(u.user_id, m.user_id) AS user_id, u.name, u.email, u.password, u.post_count,
       CASE WHEN coalesce(m.n, 0) > 0 THEN true ELSE u.tagged END AS tagged,
       coalesce(m.n, 0) AS matching_posts
FROM users u FULL JOIN m ON u.user_id = m.user_id"""

COUNT_KEYWORD_POSTS_SQL = """SELECT count(*) AS n_posts,
  count(*) FILTER (WHERE contains(lower(text), 'shakespeare')) AS n_matching
FROM posts WHERE text IS NOT NULL AND text <> ''"""

USER_TIMELINES_SQL = """SELECT user_id,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, text ASC NULLS LAST) AS INTEGER) AS position,
  ts, text
FROM posts WHERE user_id IN (SELECT user_id FROM users)"""

LIST_USERS_SQL = """SELECT CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS position,
  user_id, name, email, coalesce(post_count, 0) AS post_count FROM users"""

_DISTINCT_POST_COUNTS = """a AS (SELECT user_id, count(*) AS n
  FROM (SELECT DISTINCT user_id, ts, text FROM posts) GROUP BY user_id)"""

STALE_POST_COUNTS_SQL = f"""WITH {_DISTINCT_POST_COUNTS}
SELECT u.user_id, u.post_count AS stored, coalesce(a.n, 0) AS actual
FROM users u LEFT JOIN a ON a.user_id = u.user_id
WHERE coalesce(u.post_count, 0) <> coalesce(a.n, 0)"""

APPLY_POST_INCREMENTS_SQL = f"""WITH {_DISTINCT_POST_COUNTS}
SELECT coalesce(u.user_id, a.user_id) AS user_id, coalesce(u.post_count, 0) + coalesce(a.n, 0) AS post_count
FROM users u FULL JOIN a ON a.user_id = u.user_id"""

DAILY_POST_VOLUME_SQL = """SELECT (DATE '1970-01-01' + CAST(floor(epoch_ms(ts) / 86400000.0) AS INTEGER)) AS day,
  count(*) AS n_posts, count(DISTINCT user_id) AS authors,
  count(*) FILTER (WHERE text IS NULL OR text = '') AS empty_posts
FROM (SELECT DISTINCT user_id, ts, text FROM posts) GROUP BY ALL"""

USER_PROFILE_SUMMARY_SQL = f"""WITH spent AS ({TIME_SPENT_SQL})
SELECT u.user_id, u.name,
  (SELECT count(*) FROM posts p WHERE p.user_id = u.user_id) AS posts,
  (SELECT count(DISTINCT src) FROM follows f WHERE f.dst = u.user_id) AS followers,
  (SELECT count(DISTINCT dst) FROM follows f WHERE f.src = u.user_id) AS following,
  coalesce((SELECT total FROM spent s WHERE s.user_id = u.user_id), 0) AS time_spent
FROM users u"""

FOLLOW_GRAPH_COMPONENTS_SQL = """WITH RECURSIVE
e AS (SELECT src AS u, dst AS v FROM follows UNION SELECT dst, src FROM follows),
n AS (SELECT src AS id FROM follows UNION SELECT dst FROM follows),
r(id, other) AS (SELECT id, id FROM n UNION SELECT r.id, e.v FROM r JOIN e ON r.other = e.u),
c AS (SELECT id, min(other) AS component FROM r GROUP BY id)
SELECT id AS user_id, component, count(*) OVER (PARTITION BY component) AS size FROM c"""

UPSERT_USERS_SQL = """WITH p AS (SELECT DISTINCT * FROM user_updates WHERE action = 'put'),
l AS (SELECT user_id,
        arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS name,
        arg_max(email, seq) FILTER (WHERE email IS NOT NULL) AS email,
        arg_max(password, seq) FILTER (WHERE password IS NOT NULL) AS password
      FROM p GROUP BY user_id)
SELECT coalesce(u.user_id, l.user_id) AS user_id, coalesce(l.name, u.name) AS name,
  coalesce(l.email, u.email) AS email, coalesce(l.password, u.password) AS password, u.post_count, u.tagged
FROM users u FULL JOIN l ON u.user_id = l.user_id"""

DELETE_USERS_SQL = """SELECT * FROM users
WHERE user_id NOT IN (SELECT user_id FROM user_updates WHERE action = 'delete')"""

LATEST_USER_UPDATE_SQL = """SELECT seq, user_id, action, field, name, email, password FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn FROM user_updates) WHERE rn = 1"""

FIRST_USER_UPDATE_SQL = """SELECT seq, user_id, action, field, name, email, password FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq ASC) AS rn FROM user_updates) WHERE rn = 1"""

SCAN_USER_RANGE_SQL = """SELECT user_id, name, email FROM users
WHERE user_id >= 'k' AND user_id < 'n' AND (name IS NOT NULL OR email IS NOT NULL)"""

HOME_TIMELINES_SQL = """SELECT user_id, position, author_id, ts, text FROM (
  SELECT f.src AS user_id, p.user_id AS author_id, p.ts, p.text,
         row_number() OVER (PARTITION BY f.src ORDER BY p.ts DESC, p.user_id, p.text NULLS LAST)::INTEGER AS position
  FROM (SELECT DISTINCT src, dst FROM follows) f JOIN posts p ON p.user_id = f.dst
  WHERE f.src IN (SELECT user_id FROM users))
WHERE position <= 20"""

FOLLOW_SUGGESTIONS_SQL = """WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
common AS (SELECT a.src AS user_id, b.dst AS suggested_id, count(*) AS common
  FROM e a JOIN e b ON b.src = a.dst WHERE a.src <> b.dst GROUP BY ALL)
SELECT user_id, position, suggested_id, common FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY common DESC, suggested_id)::INTEGER AS position
  FROM common c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = c.user_id AND e.dst = c.suggested_id))
WHERE position <= 10"""

SEARCH_POSTS_SQL = r"""WITH searches AS (SELECT unnest(['hamlet', 'Shakespeare garden', 'quiet naïve rain', 'Привет']) AS search),
asked AS (SELECT DISTINCT search, lower(unnest(regexp_extract_all(search, '[\p{L}\p{N}]+'))) AS word FROM searches),
p AS (SELECT row_number() OVER () AS id, *, len(words) AS length FROM (
  SELECT DISTINCT user_id, ts, text, regexp_extract_all(text, '[\p{L}\p{N}]+') AS words FROM posts) WHERE len(words) > 0),
f AS (SELECT id, lower(word) AS word, count(*) AS f FROM (SELECT id, unnest(words) AS word FROM p) GROUP BY ALL),
d AS (SELECT word, count(*) AS d FROM f GROUP BY word), t AS (SELECT count(*) AS n, avg(length) AS a FROM p)
SELECT search, position, user_id, ts, text, score FROM (
  SELECT *, row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, ts DESC, user_id, text)::INTEGER AS position FROM (
    SELECT search, user_id, ts, text, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / a))) AS score
    FROM asked JOIN f USING (word) JOIN d USING (word) JOIN p USING (id) CROSS JOIN t GROUP BY search, id, user_id, ts, text))
WHERE position <= 20"""
