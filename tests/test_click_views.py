"""Clicks paired with page views from two streams, whatever the order of arrival."""

from pyspark.sql import functions as F
from hitlens.streaming import click_views


def test_edges_of_the_allowance(spark, tmp_path):
    """Made-up hits: exactly 30 minutes, one millisecond more, equal times, and a view before midnight."""
    root, day = str(tmp_path), 86_400_000
    rows = [(1, "a", 0, "pageStream"), (2, "a", 1_800_000, "clickStream"), (3, "b", 0, "pageStream"), (4, "b", 1_800_001, "clickStream"),
            (5, "c", day - 1, "pageStream"), (6, "c", day - 1, "pageStream"), (7, "c", day, "x"), (8, "c", day - 1, "")]
    hits = spark.createDataFrame(rows, "seq long, page string, ms long, data_type string").select(
        "*", F.timestamp_millis("ms").alias("ts"), F.lit("s").alias("app_id"), F.lit("i").alias("ip"),
        F.lit(None).cast("string").alias("user_agent"), F.lit(None).cast("string").alias("click_div"))
    for name, schema in (("hits", click_views.HIT_SCHEMA), ("pairs", click_views.PAIR_SCHEMA)):
        click_views.store.ensure_table(spark, f"{root}/{name}", schema, ["day"])
    for seqs in ([2, 4, 7], [8], [1, 3, 5], [6]):
        click_views.merge_batch(hits.where(F.col("seq").isin(seqs)), root)
    assert {r.click_seq: r.view_seq for r in click_views.read_pairs(spark, root).collect()} == {2: 1, 4: None, 7: 6, 8: 6}
