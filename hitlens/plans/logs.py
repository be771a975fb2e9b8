"""Usage-log and access-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import logs
from ..session import run_dir
from ..sources.tables import read_table

PLACEHOLDER_SITE = "111111222222"
TEST_SITES = ["2000000001", "2000000002", "2000000003", "2000000004", "2000000005"]
POOL_SIZE = 1000
POOL_SEED = 0


def parse_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parse_activity(read_table(spark, tables_dir, "activity_log"))


def time_spent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.time_spent(read_table(spark, tables_dir, "activity_log"))


def time_spent_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.time_spent_daily(read_table(spark, tables_dir, "activity_log"))


def time_spent_tsv(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-user totals written as ``user<TAB>total`` text files."""
    path = f"{run_dir(spark, 'time_spent_tsv', out)}/tsv"
    logs.write_tsv(logs.time_spent(read_table(spark, tables_dir, "activity_log")), "user_id", "total", path)
    return spark.read.text(path)


def rekey_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder request lines rewritten into test traffic and written as text."""
    path = f"{run_dir(spark, 'rekey_access_log')}/lines"
    lines = logs.rekey_lines(read_table(spark, tables_dir, "access_log"), PLACEHOLDER_SITE, TEST_SITES,
                             POOL_SIZE, POOL_SEED)
    lines.write.text(path)
    return spark.read.text(path)
