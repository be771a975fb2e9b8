"""The lake tables this library writes: stored hits and the long daily report.

Both are partitioned so that a rerun replaces only the partitions it recomputes
(dynamic partition overwrite); every other partition is left as it was.  Rows are
range-partitioned on the partition and key columns before writing, so a large day
is split over several tasks (the number is given, so small ones aren't merged again) and files come out sorted by key for min/max pruning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedup import latest_per_key
from ..operators.sizing import DEFAULT_BROADCAST_ROWS, ROWS_PER_TASK, tasks_for
from ..session import checkpointed
from .tables import SCHEMAS

REPORT_SCHEMA = T.StructType([
    T.StructField("app_id", T.StringType()), T.StructField("dim_value", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("metric", T.StringType()),
    T.StructField("day", T.DateType())])

REPORT_METRICS = ("page", "browser", "os", "city")

STORED_HITS_SCHEMA = T.StructType(
    list(SCHEMAS["hits"].fields) + [T.StructField("bucket", T.LongType()),
                                    T.StructField("offset_ms", T.LongType()),
                                    T.StructField("legacy_day", T.StringType()),
                                    T.StructField("day", T.DateType())])


def _spread(df: DataFrame, partition_cols: Sequence[str], key_cols: Sequence[str]) -> DataFrameWriter:
    order = list(partition_cols) + list(key_cols)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, *order).sortWithinPartitions(*order).write.partitionBy(*partition_cols)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      key_cols: Sequence[str] = ()) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df``."""
    _spread(df, partition_cols, key_cols).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def write_table(df: DataFrame, path: str, partition_cols: Sequence[str], key_cols: Sequence[str] = ()) -> None:
    """Write ``df`` as the whole table at ``path``, in place of an earlier one."""
    _spread(df, partition_cols, key_cols).mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def append_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], key_cols: Sequence[str] = ()) -> None:
    """Add ``df`` to the table at ``path``, with few files for each partition."""
    _spread(df, partition_cols, key_cols).mode("append").parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType | str, partition_cols: Sequence[str] = ()) -> None:
    """Create an empty Parquet table at ``path`` unless one is already there."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def of_partitions(table: DataFrame, column: str, rows: DataFrame, most: int = 4000) -> DataFrame:
    """The rows of ``table`` whose partition ``column`` has a value that occurs in ``rows``.

    Up to ``most`` values go into the filter as literals, so the scan opens only their
    folders; more are matched by a semi-join, with the same result.
    """
    values = rows.select(column).where(F.col(column).isNotNull()).distinct()
    found = [r[0] for r in values.limit(most + 1).collect()]
    return table.where(F.col(column).isin(found)) if len(found) <= most else table.join(values, column, "left_semi")


def write_report(report: DataFrame, path: str, days: DataFrame | None = None) -> None:
    """Store long report rows by (metric, day).

    With ``days``, all metrics of these days are replaced, those without a row left
    included: an empty count keeps such a partition in the write.
    """
    rows = report.select("app_id", "dim_value", "n", "metric", "day")
    if days is not None:
        null = F.lit(None).cast("string")
        rows = rows.unionByName(days.select("day").distinct().select(
            null.alias("app_id"), null.alias("dim_value"), F.lit(0).cast("long").alias("n"),
            F.explode(F.array(*map(F.lit, REPORT_METRICS))).alias("metric"), "day"))
    write_partitioned(rows, path, ["metric", "day"], ["app_id", "dim_value"])


def write_dealt_report(report: DataFrame, path: str) -> None:
    """Store long report rows that come in the order of days, as ``daily_report`` gives them,
    without moving them again.  All (metric, day) that they hold are replaced."""
    (report.select("app_id", "dim_value", "n", "metric", "day").sortWithinPartitions("metric", "day", "app_id", "dim_value")
     .write.partitionBy("metric", "day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path))


def read_report(spark: SparkSession, path: str, metric: str | None = None) -> DataFrame:
    df = spark.read.schema(REPORT_SCHEMA).parquet(path).where("n > 0")
    if metric is not None:
        df = df.where(F.col("metric") == metric)
    return df.select("app_id", "day", "metric", "dim_value", "n")


def write_hits(stored: DataFrame, path: str) -> None:
    """Store hits by day, sorted by (app_id, ts) inside each day."""
    write_partitioned(stored, path, ["day"], ["app_id", "ts"])


HIT_PLACE = ["day", "app_id", "ts"]


def _latest(hits: DataFrame, order: Sequence[str | Column], tasks: int) -> DataFrame:
    """Of each site and millisecond the hit greatest by ``order``, dealt out as hits are stored."""
    return latest_per_key(hits.repartitionByRange(tasks, *HIT_PLACE), HIT_PLACE, order)


def _write_days(hits: DataFrame, path: str) -> None:
    """Replace the days in ``hits``, which stay in the tasks that they are in."""
    (hits.sortWithinPartitions(*HIT_PLACE).write.partitionBy("day").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def write_latest(hits: DataFrame, path: str, order: Sequence[str | Column], tasks: int, columns: Sequence[str] | None = None) -> None:
    """Store of each site and millisecond in ``hits`` (with ``day``) the hit greatest by ``order``.

    Choosing it and sorting the table take one shuffle: rows are dealt out as they are stored.
    """
    _write_days(_latest(hits, order, tasks).select(*(columns or hits.columns)), path)


def _in_small_tasks(stored: DataFrame) -> DataFrame:
    """``stored`` hits, read in several scans if they are many: one large scan gives its tasks
    more rows than they can sort in memory."""
    scans = -(-stored.count() // (ROWS_PER_TASK * stored.sparkSession.sparkContext.defaultParallelism))
    if scans <= 1:
        return stored
    turn = F.pmod(F.unix_date("day"), F.lit(scans))
    return reduce(DataFrame.unionByName, [stored.where(turn == i) for i in range(scans)])


def merge_hits(new_hits: DataFrame, path: str, schema: T.StructType, days: DataFrame, by_seq: bool = False,
               order: Sequence[str] = (), most: int = DEFAULT_BROADCAST_ROWS) -> None:
    """Add ``new_hits`` (on no other than ``days``) to the hits stored at ``path``, a table that
    need not exist yet.

    Where a site and millisecond is already stored, the new hit wins, or with ``by_seq`` the
    one with the higher ``seq``; of several new hits, the greatest by ``order``.  All other hits
    stay, those of the same days included: merged days are staged in a folder aside by the
    write, and only once they are whole are their partitions replaced.

    Stored hits are copied where they are read, less the replaced ones; only if these are more
    than ``most``, or ``seq`` decides, are stored and new hits dealt out together.
    """
    spark, new_hits = new_hits.sparkSession, new_hits.select(*schema.names)
    ensure_table(spark, path, schema, ["day"])
    stored = of_partitions(spark.read.schema(schema).parquet(path), "day", days)
    if not by_seq:
        rows, replaced = new_hits.count(), new_hits.select(*HIT_PLACE)
        if rows > most:
            replaced = checkpointed(stored.select(*HIT_PLACE).join(replaced, HIT_PLACE, "left_semi"))
        if rows <= most or replaced.count() <= most:
            kept = _in_small_tasks(stored).join(F.broadcast(replaced), HIT_PLACE, "left_anti").select(*schema.names)
            _write_days(kept.unionByName(_latest(new_hits, order, tasks_for(new_hits, rows))), path)
            return
    rows = stored.withColumn("_new", F.lit(0)).unionByName(new_hits.withColumn("_new", F.lit(1)))
    write_latest(rows, path, ["seq", "_new"] if by_seq else ["_new", *order], tasks_for(rows), schema.names)


def add_rejects(rejects: DataFrame, path: str) -> None:
    """Quarantine the rejected records of one batch beside those of other batches.

    The batch's folder is named after its rejects, so the same batch again replaces its own.
    """
    spark = rejects.sparkSession
    mark = F.xxhash64(*rejects.columns).cast("decimal(20,0)")
    found = rejects.agg(F.count(F.lit(1)).alias("n"), F.sum(mark).alias("marks")).first()
    ensure_table(spark, path, T.StructType([*rejects.schema, T.StructField("batch", T.StringType())]), ["batch"])
    if found.n:
        rejects.write.mode("overwrite").parquet(f"{path}/batch=r{found.n}_{found.marks}")


def read_hits(spark: SparkSession, path: str, schema: T.StructType = STORED_HITS_SCHEMA,
              app_ids: Sequence[str] | None = None, first_day: date | None = None,
              last_day: date | None = None) -> DataFrame:
    """Scan stored hits, optionally for some sites and an inclusive day range.

    The day bounds prune partitions; the site list becomes a pushed Parquet filter.
    """
    df = spark.read.schema(schema).parquet(path)
    if first_day is not None:
        df = df.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col("day") <= F.lit(last_day))
    if app_ids is not None:
        df = df.where(F.col("app_id").isin(list(app_ids)))
    return df
