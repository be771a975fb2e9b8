"""Exact deduplication by tree-merging sorted digest runs.

Every input partition is a run: its rows are reduced to one entry per text digest.  Runs
then merge in rounds, ``fan_in`` neighbours at a time, as in a binomial reduction tree.
An entry carries the identifier of the row to keep, so each level ships at most one entry
per digest and run, however many copies a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import skew_join
from ..session import Workspace

WHITE_SPACE = r"[ \t-\r]+"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fan_in: int = 16) -> DataFrame:
    """Group the rows of ``docs`` whose normalised texts are equal.

    Returns one row per input row: ``id_col``, keep_id, group_size, kept, text_sha256.  Of a
    group stays the row with the most code points in its original text, then the smallest
    id.  Equal means an equal SHA-256 digest, verified by an independent 64-bit hash and the
    length.  Null and empty texts form one group.  Rows that repeat an id and its text count
    each, and are all marked kept if that id is kept; a null id is kept only where its group
    has no other row of that length.  An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "exact-dedup")
    text = normalised(F.col(text_col))
    rows = work.keep(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.length(text_col), F.lit(0)).alias("chars"), text.alias("t"),
        F.spark_partition_id().alias("run"))
        .select("id", "chars", "run", F.sha2("t", 256).alias("digest"),
                F.struct(F.xxhash64("t").alias("hash"), F.length("t").alias("length")).alias("proof")))
    better = F.struct((-F.col("chars")).alias("fewer"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"))
    runs = (rows.groupBy("run", "digest", "proof")
            .agg(F.min(better).alias("best"), F.count(F.lit(1)).alias("n")))
    width = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while width > 1:
        runs = (runs.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), "digest", "proof")
                .agg(F.min("best").alias("best"), F.sum("n").alias("n")))
        width = -(-width // fan_in)
    key = F.struct("digest", "proof").alias("key")
    groups = work.keep(runs.select(key, F.col("best.id").alias("keep_id"), F.col("n").alias("group_size")))
    # A group above a thousandth of the rows is joined by broadcast; there are at most a thousand.
    hot = groups.where(F.col("group_size") > max(rows.count() // 1000, 1)).select("key")
    return (skew_join(rows.select("id", "digest", key), groups, "key", hot)
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")))


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_kept"))
    return docs.join(kept.distinct(), docs[id_col].eqNullSafe(F.col("_kept")), "left_semi")
