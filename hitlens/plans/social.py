"""Account, post and follow-graph jobs over the ``users``, ``user_updates``, ``posts``,
``follows`` and ``activity_log`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph, keyed, logs, search, social
from ..session import run_dir
from ..sources.tables import read_table

TAG_KEYWORD = "hamlet"
COUNT_KEYWORD = "shakespeare"
RANGE_START, RANGE_STOP = "k", "n"
USER_COLUMNS = social.USER_COLUMNS
SEARCHES = ["hamlet", "Shakespeare garden", "quiet naïve rain", "Привет"]


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def _write_users(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write a new users table and return it as stored."""
    path = f"{run_dir(spark, job)}/users"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def weak_passwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.weak_passwords(_t(spark, tables_dir, "users"))


def reverse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.reverse_edges(_t(spark, tables_dir, "follows"))


def distinct_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.distinct_edges(_t(spark, tables_dir, "follows"))


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.follower_counts(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "follows"))


def following_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.following_counts(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "follows"))


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.mutual_follows(_t(spark, tables_dir, "follows"))


def list_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.list_relations(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "follows"))


def lookup_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's author looked up in ``users``: one answer per request."""
    return social.lookup(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "posts"), "user_id",
                         ["name", "email", "post_count"])


def tag_keyword_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = social.tag_authors(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "posts"), TAG_KEYWORD)
    return _write_users(spark, tagged, "tag_keyword_authors")


def count_keyword_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.count_keyword_posts(_t(spark, tables_dir, "posts"), COUNT_KEYWORD)


def user_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.timelines(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "posts"))


def home_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's home feed: the twenty newest posts of the accounts they follow."""
    return social.home_timelines(*[_t(spark, tables_dir, name) for name in ("users", "follows", "posts")])


def follow_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten accounts to follow for every user, by how many of their followings follow them."""
    return social.follow_suggestions(_t(spark, tables_dir, "follows"))


def list_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.list_users(_t(spark, tables_dir, "users"))


def stale_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.stale_post_counts(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "posts"))


def apply_post_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    new_users = social.apply_increments(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "posts"))
    return _write_users(spark, new_users, "apply_post_increments").select("user_id", "post_count")


def daily_post_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.daily_post_volume(_t(spark, tables_dir, "posts"))


def user_profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.profile_summary(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "posts"),
                                  _t(spark, tables_dir, "follows"),
                                  logs.time_spent(_t(spark, tables_dir, "activity_log")))


def user_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.influence(_t(spark, tables_dir, "follows"))


def follow_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.components(_t(spark, tables_dir, "follows"))


def upsert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    puts = _t(spark, tables_dir, "user_updates").where(F.col("action") == "put").distinct()
    new_users = keyed.upsert(_t(spark, tables_dir, "users"), puts, "user_id", keyed.VALUE_FIELDS)
    return _write_users(spark, new_users.select(*USER_COLUMNS), "upsert_users")


def delete_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    deletes = _t(spark, tables_dir, "user_updates").where(F.col("action") == "delete")
    return keyed.delete_keys(_t(spark, tables_dir, "users"), deletes)


def retract_user_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.resolve_retractions(_t(spark, tables_dir, "user_updates"))


def apply_user_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    new_users = keyed.replay(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "user_updates"))
    return _write_users(spark, new_users.select(*USER_COLUMNS), "apply_user_updates")


def latest_user_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.latest_change(_t(spark, tables_dir, "user_updates"))


def first_user_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.first_change(_t(spark, tables_dir, "user_updates"))


def scan_user_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.scan_range(_t(spark, tables_dir, "users"), "user_id", RANGE_START, RANGE_STOP, ["name", "email"])


def keyword_post_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the style classifier on the posts, flag every post, and tag the authors
    of flagged posts in a new users table."""
    from ..operators import classify
    posts = _t(spark, tables_dir, "posts")
    model = classify.train(classify.training_rows(posts))
    flagged = classify.flag_posts(model, posts)
    tagged = classify.tag_styled_authors(_t(spark, tables_dir, "users"), flagged)
    return _write_users(spark, tagged, "keyword_post_classifier")


def search_posts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store a word index of all posts and answer some searches from it, the best posts first.
    ``operators.search.search`` answers more searches from the same index."""
    path, posts = f"{run_dir(spark, 'search_posts', out)}/post_index", _t(spark, tables_dir, "posts")
    search.index_posts(posts, path)
    return search.search(posts, path, SEARCHES)


def follow_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each user sits in the densely linked core of the follow graph."""
    return graph.core_numbers(_t(spark, tables_dir, "follows"))
