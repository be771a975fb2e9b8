"""Keep the daily page report current from the hit stream.

Two tables only ever grow.  ``winners`` holds each hit that became the one stored for its
site and millisecond (highest seq, however late or repeated a row is); ``page_changes``
holds what that did to the page counts: +1 for the new hit's page, -1 for the replaced
one's.  Both are partitioned by stream, batch and day:

- a batch reads the winners of its own days only, and rewrites nothing of other batches;
- a batch replayed after a stop replaces its own partitions, and leaves them out when it
  looks up older winners, so nothing is lost or counted twice;
- a stream with a new checkpoint has a new id, so it can go on from kept tables.

The report is the sum of the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedup import latest_per_key, with_day
from ..session import Workspace
from ..sources import store
from .sources import stream_id

PLACE = ["stream", "batch_id", "day"]
_PLACE_FIELDS = [T.StructField("stream", T.StringType()), T.StructField("batch_id", T.LongType()),
                 T.StructField("day", T.DateType())]
WINNER_SCHEMA = T.StructType([T.StructField("app_id", T.StringType()), T.StructField("ts", T.TimestampType()),
                              T.StructField("seq", T.LongType()), T.StructField("page", T.StringType()), *_PLACE_FIELDS])
CHANGE_SCHEMA = T.StructType([T.StructField("app_id", T.StringType()), T.StructField("page", T.StringType()),
                              T.StructField("n", T.LongType()), *_PLACE_FIELDS])


def earlier_winners(arrived: DataFrame, batch_id: int, state_root: str, stream: str) -> DataFrame:
    """Per (app_id, ts) the newest hit stored by other batches, on the days of ``arrived``."""
    winners = arrived.sparkSession.read.schema(WINNER_SCHEMA).parquet(f"{state_root}/winners")
    own = (F.col("stream") == stream) & (F.col("batch_id") == batch_id)
    return (store.of_partitions(winners.where(~own), "day", arrived)
            .groupBy("app_id", "ts").agg(F.max(F.struct("seq", "page")).alias("old")))


def merge_batch(batch: DataFrame, batch_id: int, state_root: str, stream: str) -> None:
    work = Workspace(batch.sparkSession, "page-hits")
    arrived = work.keep(with_day(latest_per_key(batch.select("app_id", "ts", "seq", "page"), ["app_id", "ts"], ["seq"])))
    newer = F.coalesce(F.col("seq") > F.col("old.seq"), F.col("seq").isNotNull())
    changed = work.keep(arrived.join(earlier_winners(arrived, batch_id, state_root, stream), ["app_id", "ts"], "left")
                        .where(F.col("old").isNull() | newer)
                        .withColumns({"stream": F.lit(stream), "batch_id": F.lit(batch_id).cast("long")}))
    replaced = changed.where("old is not null").select("app_id", F.col("old.page").alias("page"), F.lit(-1).alias("d"), *PLACE)
    changes = (changed.select("app_id", "page", F.lit(1).alias("d"), *PLACE).unionByName(replaced)
               .groupBy("app_id", "page", *PLACE).agg(F.sum("d").alias("n")).where("n <> 0"))
    store.write_partitioned(changed.drop("old"), f"{state_root}/winners", PLACE, ["app_id", "ts"])
    store.write_partitioned(changes, f"{state_root}/page_changes", PLACE, ["app_id", "page"])
    work.drop()


def maintain_page_report(hits: DataFrame, state_root: str, checkpoint: str, trigger: dict | None = None):
    """Start the stream over ``hits`` rows; tables live under ``state_root``."""
    spark = hits.sparkSession
    store.ensure_table(spark, f"{state_root}/winners", WINNER_SCHEMA, PLACE)
    store.ensure_table(spark, f"{state_root}/page_changes", CHANGE_SCHEMA, PLACE)
    stream = stream_id(spark, checkpoint)
    writer = (hits.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, state_root, stream)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_page_report(spark, state_root: str) -> DataFrame:
    return (spark.read.schema(CHANGE_SCHEMA).parquet(f"{state_root}/page_changes")
            .groupBy("app_id", "day", "page").agg(F.sum("n").alias("n")).where("n > 0"))
