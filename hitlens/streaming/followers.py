"""Keep the followers index current as follow edges stream in.

Each micro-batch reverses its edges, drops pairs already stored and appends the rest.
A batch replayed after a failure finds its own rows already stored and appends
nothing, so the table holds every distinct (user_id, follower_id) exactly once.  The
index is partitioned by a hash bucket of user_id; a small batch only reads the
buckets it touches, as their numbers are part of the scan's filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import store

BUCKETS = 256
INDEX_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()),
                             T.StructField("follower_id", T.StringType()),
                             T.StructField("bucket", T.IntegerType())])


def _bucket(col) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS)).cast("int")


def append_new_followers(batch: DataFrame, index_path: str) -> None:
    spark = batch.sparkSession
    pairs = (batch.select(F.col("dst").alias("user_id"), F.col("src").alias("follower_id")).distinct()
             .withColumn("bucket", _bucket(F.col("user_id"))))
    stored = store.of_partitions(spark.read.schema(INDEX_SCHEMA).parquet(index_path), "bucket", pairs)
    fresh = pairs.join(stored, ["bucket", "user_id", "follower_id"], "left_anti")
    fresh.select("user_id", "follower_id", "bucket").write.mode("append").partitionBy("bucket").parquet(index_path)


def maintain_followers(edges: DataFrame, index_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the stream; returns the running ``StreamingQuery``."""
    store.ensure_table(edges.sparkSession, index_path, INDEX_SCHEMA, ["bucket"])
    writer = (edges.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _: append_new_followers(df, index_path)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_followers(spark, index_path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(index_path).select("user_id", "follower_id")
