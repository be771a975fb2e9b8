"""Bounded samples of labelled rows, to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAIN = 1 << 30


def balanced_sample(rows: DataFrame, id_col: str, class_col: str, per_class: int, salt: int = 0) -> DataFrame:
    """About ``per_class`` rows of each value of ``class_col`` (all, where it has fewer), picked
    by a hash of their ids.  Rows without a class are left out."""
    counts = (rows.where(F.col(class_col).isNotNull()).groupBy(F.col(class_col).alias("_class"))
              .agg(F.count(F.lit(1)).alias("_n")))
    share = F.broadcast(counts.withColumn("_below", F.lit(per_class * GRAIN) / F.col("_n")).drop("_n"))
    return (rows.join(share, F.col(class_col) == F.col("_class"))
            .where(F.pmod(F.xxhash64(F.lit(salt), id_col), F.lit(GRAIN)) < F.col("_below")).drop("_class", "_below"))


def window_of(text: Column, key: Column, chars: int) -> Column:
    """``chars`` characters of ``text`` from a place that depends on ``key``."""
    start = F.pmod(F.xxhash64(key), F.greatest(F.length(text) - chars, F.lit(0)) + 1) + 1
    return F.substr(text, start.cast("int"), F.lit(chars))
