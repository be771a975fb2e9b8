"""Reference tables copied between a relational database and the lake over JDBC.

Connection options (url, user, password, driver) always come from the caller and are
never written into outputs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CITY_COLUMNS = ["city_id", "country_id", "name", "lat", "lng", "state"]


def read_table(spark: SparkSession, options: Mapping[str, str], table: str) -> DataFrame:
    return spark.read.format("jdbc").options(**options).option("dbtable", table).load()


def import_table(spark: SparkSession, options: Mapping[str, str], table: str, path: str) -> DataFrame:
    """Copy a whole table into Parquet at ``path``, replacing an earlier copy."""
    read_table(spark, options, table).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def import_geo_tables(spark: SparkSession, options: Mapping[str, str], lake: str,
                      cities_table: str = "cities", countries_table: str = "countries") -> DataFrame:
    """Copy the city and country tables whole; returns the cities copy."""
    import_table(spark, options, countries_table, f"{lake}/countries")
    return import_table(spark, options, cities_table, f"{lake}/cities")


def import_ip_shards(spark: SparkSession, options: Mapping[str, str], path: str,
                     octets: Iterable[int] = range(256), table_pattern: str = "ip4_{octet}",
                     partitions: int = 8) -> DataFrame:
    """Copy per-octet block tables (b, c, city_id) into one table partitioned by ``a``.

    Each shard is read in ``partitions`` parallel ranges of ``b``; every shard replaces
    only its own ``a=<octet>`` partition.
    """
    for octet in octets:
        shard = (spark.read.format("jdbc").options(**options)
                 .option("dbtable", table_pattern.format(octet=octet))
                 .option("partitionColumn", "b").option("lowerBound", 0).option("upperBound", 256)
                 .option("numPartitions", partitions).load())
        (shard.select(F.lit(octet).cast("int").alias("a"), F.col("b").cast("int"), F.col("c").cast("int"),
                      F.col("city_id").cast("int"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("a").parquet(path))
    return spark.read.parquet(path).select("a", "b", "c", "city_id")


def copy_country_cities(cities: DataFrame, options: Mapping[str, str], target_table: str,
                        country_id: int = 226) -> DataFrame:
    """Append one country's cities, six typed columns, to a database table.  Values
    travel as typed parameters, so quotes and nulls arrive unchanged."""
    rows = cities.where(F.col("country_id") == country_id).select(*CITY_COLUMNS)
    rows.write.format("jdbc").options(**options).option("dbtable", target_table).mode("append").save()
    return rows
