"""Explicit schemas of the input tables and a reader that applies them.

Ids such as site ids are all digits but must stay strings (leading zeros), so every
read passes its schema instead of trusting inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, typ) for name, typ in cols])


SCHEMAS = {
    "hits": _schema(("seq", L), ("app_id", S), ("ts", TS), ("ip", S), ("page", S),
                    ("data_type", S), ("click_div", S), ("header", S), ("user_agent", S),
                    ("referrer", S)),
    "visit_hits": _schema(("seq", L), ("app_id", S), ("ts", TS), ("ip", S), ("page", S),
                          ("data_type", S), ("click_div", S), ("header", S), ("user_agent", S),
                          ("referrer", S)),
    "hit_xml": _schema(("chunk_id", L), ("file_name", S), ("body", S)),
    "ip_blocks": _schema(("a", I), ("b", I), ("c", I), ("city_id", I)),
    "cities": _schema(("city_id", I), ("country_id", I), ("name", S), ("lat", D),
                      ("lng", D), ("state", S)),
    "countries": _schema(("country_id", I), ("name", S)),
    "users": _schema(("user_id", S), ("name", S), ("email", S), ("password", S),
                     ("post_count", L), ("tagged", B)),
    "user_updates": _schema(("seq", L), ("user_id", S), ("action", S), ("field", S),
                            ("name", S), ("email", S), ("password", S)),
    "posts": _schema(("user_id", S), ("ts", TS), ("text", S)),
    "follows": _schema(("src", S), ("dst", S)),
    "activity_log": _schema(("value", S)),
    "access_log": _schema(("value", S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
