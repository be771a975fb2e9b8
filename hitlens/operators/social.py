"""Accounts, posts and the follow graph as whole tables.

Each operation the account store offered one key at a time (look up a user, count a
user's followers, list a user's posts, tag a user) is answered here for every key at
once with joins and grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timekeys
from ..session import checkpointed
from .ordering import number_rows
from .sizing import heavy_keys, skew_join

USER_COLUMNS = ["user_id", "name", "email", "password", "post_count", "tagged"]


def distinct_edges(follows: DataFrame) -> DataFrame:
    """The edge set: each (src, dst) pair once; self-edges and unknown ids kept."""
    return follows.select("src", "dst").distinct()


def add_follows(follows: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Insert edges into an edge set, where a pair is stored at most once."""
    return distinct_edges(follows.select("src", "dst").unionByName(new_edges.select("src", "dst")))


def reverse_edges(follows: DataFrame) -> DataFrame:
    """The followers index: every edge reversed, repeats kept."""
    return follows.select(F.col("dst").alias("user_id"), F.col("src").alias("follower_id"))


def _per_user_count(users: DataFrame, counts: DataFrame) -> DataFrame:
    return (users.select("user_id").join(counts, "user_id", "left")
            .select("user_id", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def follower_counts(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Distinct followers of every user (0 for none)."""
    counts = distinct_edges(follows).groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
    return _per_user_count(users, counts)


def following_counts(users: DataFrame, follows: DataFrame) -> DataFrame:
    counts = distinct_edges(follows).groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
    return _per_user_count(users, counts)


def mutual_follows(follows: DataFrame) -> DataFrame:
    """Unordered pairs with an edge each way, as (user_a < user_b).

    Each edge is folded onto its ordered pair with a direction flag, so one grouped
    aggregate finds the pairs seen in both directions; no self-join is needed.
    """
    e = follows.where(F.col("src") != F.col("dst"))
    forward = F.col("src") < F.col("dst")
    return (e.select(F.least("src", "dst").alias("user_a"), F.greatest("src", "dst").alias("user_b"),
                     forward.alias("fwd"))
            .groupBy("user_a", "user_b").agg(F.max("fwd").alias("f"), F.min("fwd").alias("g"))
            .where(F.col("f") & ~F.col("g")).select("user_a", "user_b"))


def _endpoints(edges: DataFrame) -> DataFrame:
    """Each edge as two rows: (src, '->', dst) and (dst, '<-', src)."""
    return edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("user_id"), F.lit("->").alias("relation"), F.col("dst").alias("other_id")),
        F.struct(F.col("dst").alias("user_id"), F.lit("<-").alias("relation"), F.col("src").alias("other_id")),
    )).alias("e")).select("e.*")


def list_relations(users: DataFrame, follows: DataFrame) -> DataFrame:
    """For each known user: ``->`` rows for whom they follow, ``<-`` rows for followers.

    One scan of the edges: each edge is unpivoted into its two endpoint rows, which meet
    the users in a single semi-join.
    """
    return _endpoints(distinct_edges(follows)).join(users.select("user_id"), "user_id", "left_semi")


def lookup(table: DataFrame, requests: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Answer every request row with the matching ``table`` row, or nulls and
    ``found = false``; a key asked n times is answered n times.

    Only the key of the requests is read.  Keys asked most often meet a broadcast of
    just their rows, so none of them fills a partition.
    """
    asked = requests.select(key)
    answers = table.select(key, *columns).withColumn("_found", F.lit(True))
    return (skew_join(asked, answers, key, heavy_keys(asked, key), "left")
            .select(key, F.coalesce("_found", F.lit(False)).alias("found"), *columns))


def weak_passwords(users: DataFrame, min_len: int = 4) -> DataFrame:
    """Accounts whose password is missing or shorter than ``min_len`` UTF-8 bytes; the
    password itself is never returned."""
    pw = F.col("password")
    return users.where(pw.isNull() | (F.octet_length(pw) < min_len)).select("user_id", "name", "email")


def mentions(text_col, keyword: str):
    """Case-insensitive literal substring test; null text never matches."""
    return F.coalesce(F.lower(text_col).contains(keyword.lower()), F.lit(False))


def tag_authors(users: DataFrame, posts: DataFrame, keyword: str) -> DataFrame:
    """Tag every author of a matching post and count their matching posts.  Unknown
    authors get sparse rows; tags are only ever set, never cleared."""
    matching = (posts.where(mentions(F.col("text"), keyword))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("matching_posts")))
    joined = users.join(matching, "user_id", "full")
    n = F.coalesce("matching_posts", F.lit(0)).cast("long")
    return joined.select("user_id", "name", "email", "password", "post_count",
                         F.when(n > 0, F.lit(True)).otherwise(F.col("tagged")).alias("tagged"),
                         n.alias("matching_posts"))


def count_keyword_posts(posts: DataFrame, keyword: str) -> DataFrame:
    """(n_posts, n_matching) over posts with non-null, non-empty text."""
    text = F.col("text")
    return (posts.where(text.isNotNull() & (text != ""))
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(mentions(text, keyword)).alias("n_matching")))


def timelines(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Every known user's posts newest first, numbered from 1 (ties by text, nulls last)."""
    known = posts.join(users.select("user_id"), "user_id", "left_semi")
    numbered = number_rows(known, [F.col("ts").desc(), F.col("text").asc_nulls_last()], ["user_id"])
    return numbered.select("user_id", "position", "ts", "text")


def home_timelines(users: DataFrame, follows: DataFrame, posts: DataFrame, size: int = 20) -> DataFrame:
    """The ``size`` newest posts of the accounts each known user follows, numbered from 1
    (ties by author, then text, nulls last).

    A feed never takes more than ``size`` posts of one author, so only those are joined, as
    one row for each author; both rankings are cut inside the tasks before they shuffle.
    """
    newest = [F.col("ts").desc(), F.col("text").asc_nulls_last()]
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(*newest))
    recent = (posts.withColumn("_rank", rank).where(F.col("_rank") <= size)
              .groupBy(F.col("user_id").alias("author_id")).agg(F.collect_list(F.struct("ts", "text")).alias("_posts")))
    edges = (follows.distinct().join(users.select(F.col("user_id").alias("src")), "src", "left_semi")
             .select(F.col("src").alias("user_id"), F.col("dst").alias("author_id")))
    feed = (skew_join(edges, recent, "author_id", heavy_keys(edges, "author_id"))
            .select("user_id", "author_id", F.inline("_posts")))
    position = F.row_number().over(Window.partitionBy("user_id").orderBy(newest[0], "author_id", newest[1]))
    return (feed.withColumn("position", position).where(F.col("position") <= size)
            .select("user_id", "position", "author_id", "ts", "text"))


def follow_suggestions(follows: DataFrame, size: int = 10) -> DataFrame:
    """Per user the ``size`` accounts that most of the accounts they follow also follow, and
    that they don't follow yet: user_id, position, suggested_id, common.

    Two-step paths are counted inside the tasks before they shuffle, and the ranking is cut
    there too.  Spark splits the rows of an account with very many followers at the join.
    """
    edges = checkpointed(distinct_edges(follows).where(F.col("src") != F.col("dst")))
    first = edges.select(F.col("src").alias("user_id"), F.col("dst").alias("via"))
    second = edges.select(F.col("src").alias("via"), F.col("dst").alias("suggested_id"))
    common = (first.join(second, "via").where(F.col("user_id") != F.col("suggested_id"))
              .groupBy("user_id", "suggested_id").agg(F.count(F.lit(1)).alias("common")))
    known = edges.select(F.col("src").alias("user_id"), F.col("dst").alias("suggested_id"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("common").desc(), "suggested_id"))
    return (common.join(known, ["user_id", "suggested_id"], "left_anti").withColumn("position", rank)
            .where(F.col("position") <= size).select("user_id", "position", "suggested_id", "common"))


def list_users(users: DataFrame) -> DataFrame:
    """All accounts in id order with a position; missing post counts read as 0."""
    numbered = number_rows(users, [F.col("user_id").asc()])
    return numbered.select("position", "user_id", "name", "email",
                           F.coalesce("post_count", F.lit(0)).cast("long").alias("post_count"))


def post_counts(posts: DataFrame, distinct_rows: bool) -> DataFrame:
    rows = posts.select("user_id", "ts", "text")
    if distinct_rows:
        rows = rows.distinct()
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def stale_post_counts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Accounts whose stored counter (null read as 0) differs from their distinct posts."""
    actual = post_counts(posts, True)
    joined = users.join(actual, "user_id", "left").withColumn("actual", F.coalesce("n", F.lit(0)).cast("long"))
    return (joined.where(F.coalesce("post_count", F.lit(0)) != F.col("actual"))
            .select("user_id", F.col("post_count").alias("stored"), "actual"))


def apply_increments(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Raise stored counters by each user's distinct posts; authors missing from
    ``users`` get new sparse rows.  Other columns are kept."""
    inc = post_counts(posts, True)
    joined = users.join(inc, "user_id", "full")
    return joined.select("user_id", "name", "email", "password",
                         (F.coalesce("post_count", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("long").alias("post_count"),
                         "tagged")


def daily_post_volume(posts: DataFrame) -> DataFrame:
    rows = posts.select("user_id", "ts", "text").distinct()
    text = F.col("text")
    return (rows.groupBy(timekeys.utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("authors"),
                 F.count_if(text.isNull() | (text == "")).alias("empty_posts")))


def profile_summary(users: DataFrame, posts: DataFrame, follows: DataFrame, time_spent: DataFrame) -> DataFrame:
    """One row per account: posts, distinct followers and followings, time spent."""
    degrees = (_endpoints(distinct_edges(follows)).groupBy("user_id")
               .agg(F.count_if(F.col("relation") == "<-").alias("followers"),
                    F.count_if(F.col("relation") == "->").alias("following")))
    n_posts = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    spent = time_spent.select("user_id", F.col("total").alias("time_spent"))
    out = users.select("user_id", "name")
    for part in (n_posts, degrees, spent):
        out = out.join(part, "user_id", "left")
    zero = F.lit(0)
    return out.select("user_id", "name",
                      *[F.coalesce(c, zero).cast("long").alias(c)
                        for c in ("posts", "followers", "following", "time_spent")])
