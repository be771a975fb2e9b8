"""Load collector XML continuously as chunks arrive.

Each micro-batch cuts and parses its chunks, writes its rejects to the quarantine
under the ids of the stream and the batch (a new checkpoint means a new stream), and merges its hits into the stored hits of the days it touches:
per (app_id, ts) the greatest record by the remaining columns wins.  That choice is
associative and ignores repeats, so batch boundaries, chunks delivered twice and
replays after a restart all leave the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import Workspace
from ..sources import store, xml
from ..sources.tables import SCHEMAS
from .sources import stream_id

HITS_SCHEMA = T.StructType([T.StructField(c, T.TimestampType() if c == "ts" else T.StringType())
                            for c in xml.HIT_COLUMNS] + [T.StructField("day", T.DateType())])
REJECT_SCHEMA = T.StructType([T.StructField("chunk_id", T.LongType()), T.StructField("record_no", T.IntegerType()),
                              T.StructField("record", T.StringType())])


def load_batch(batch: DataFrame, batch_id: int, hits_path: str, quarantine_path: str, stream: str) -> None:
    spark = batch.sparkSession
    work = Workspace(spark, "xml-stream")
    parsed = work.keep(xml.parse_records(xml.cut_records(batch)))
    (parsed.where(F.col("rejected")).select("chunk_id", "record_no", "record")
     .write.mode("overwrite").parquet(f"{quarantine_path}/stream={stream}/batch={batch_id}"))
    arrived = work.keep(xml.one_per_millisecond(parsed.where(~F.col("rejected"))))
    current = store.of_partitions(spark.read.schema(HITS_SCHEMA).parquet(hits_path), "day", arrived)
    merged = xml.one_per_millisecond(current.select(*xml.HIT_COLUMNS).unionByName(arrived.select(*xml.HIT_COLUMNS)))
    store.write_hits(work.keep(merged), hits_path)
    work.drop()


def load_xml_stream(chunks: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    spark = chunks.sparkSession
    hits_path, quarantine = f"{root}/hits", f"{root}/quarantine"
    store.ensure_table(spark, hits_path, HITS_SCHEMA, ["day"])
    stream = stream_id(spark, checkpoint)
    writer = (chunks.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: load_batch(df, bid, hits_path, quarantine, stream)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_loaded_hits(spark, root: str) -> DataFrame:
    return spark.read.schema(HITS_SCHEMA).parquet(f"{root}/hits").select(*HITS_SCHEMA.fieldNames())


def read_quarantine(spark, root: str) -> DataFrame:
    """Rejected records; a chunk delivered twice is listed once."""
    return (spark.read.schema(REJECT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/quarantine")
            .distinct().select("chunk_id", "record"))


CHUNK_SCHEMA = SCHEMAS["hit_xml"]
