"""IP block tables kept per first octet: comma-separated files and per-octet shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHARD_SCHEMA = T.StructType([T.StructField("b", T.IntegerType()), T.StructField("c", T.IntegerType()),
                             T.StructField("city_id", T.IntegerType())])
# The first octet is the last run of digits in a shard file's file name.
DEFAULT_OCTET_PATTERN = r"(\d+)[^/\d]*$"
# For a table it is the last run of digits in the name of its folder.
DEFAULT_SHARD_PATTERN = r"(\d+)[^/\d]*/[^/]*$"


def read_ip_csv(spark: SparkSession, path: str, octet_pattern: str = DEFAULT_OCTET_PATTERN) -> DataFrame:
    """Read ``b,c,city_id`` lines from every file under ``path``; ``a`` comes from the
    file path through ``octet_pattern`` (group 1).  Empty fields read as null.

    Files are listed recursively without partition inference, so the octet is taken
    from the name as written, whatever the folder layout.
    """
    lines = (spark.read.schema(SHARD_SCHEMA).option("recursiveFileLookup", "true")
             .option("mode", "FAILFAST").csv(path))
    octet = F.regexp_extract(F.col("_metadata.file_path"), octet_pattern, 1).try_cast("int")
    return lines.select(octet.alias("a"), "b", "c", "city_id")


def union_ip_shards(spark: SparkSession, path: str, octet_pattern: str = DEFAULT_SHARD_PATTERN) -> DataFrame:
    """Append the per-octet tables of (b, c, city_id) under ``path`` into one block table,
    ``a`` taken from each table's folder name; nothing is removed.  All are read in one scan."""
    rows = spark.read.schema(SHARD_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    octet = F.regexp_extract(F.col("_metadata.file_path"), octet_pattern, 1).try_cast("int")
    return rows.select(octet.alias("a"), "b", "c", "city_id")
