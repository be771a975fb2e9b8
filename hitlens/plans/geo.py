"""Checks of the IP block reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import geo
from ..sources.tables import read_table


def ip_block_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks mapped to more than one city, with the city the lookup picks."""
    return geo.block_conflicts(read_table(spark, tables_dir, "ip_blocks"))
