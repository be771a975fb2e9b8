"""Usage-log and access-log lines: parse, total, and rewrite into test traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run of [A-Za-z0-9_], or the empty token before a leading separator.
_TOKEN = r"\w+|^(?!\w)"
USER_TOKEN = 5
DURATION_TOKEN = 7


def tokens(line):
    """Word tokens of a line: trailing separators removed, then split on runs of
    characters outside [A-Za-z0-9_]; a leading separator leaves an empty first token."""
    return F.regexp_extract_all(line, F.lit(_TOKEN), F.lit(0))


def _match(text, pattern: str, group: int = 0):
    """What ``pattern`` finds in ``text``, or null."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), 0)


def parse_activity(lines: DataFrame, keep_date: bool = False) -> DataFrame:
    """(user_id, duration) per usable line; token 7 loses its last character whatever
    it is (no unit conversion) and must then be a 64-bit base-10 integer.

    A filter cuts the line anew for each use of its tokens, so each field uses them once."""
    digits = _match(F.get(F.col("_t"), DURATION_TOKEN), "^([0-9]+).$", 1)
    fields = [F.get(F.col("_t"), USER_TOKEN).alias("user_id"), digits.try_cast("long").alias("duration")]
    if keep_date:
        date_text = _match(F.array_join(F.slice("_t", 1, 3), "-"), "^[0-9]+-[0-9]+-[0-9]+$")
        fields.append(F.try_to_timestamp(date_text, F.lit("y-M-d")).cast("date").alias("day"))
    return lines.select(tokens(F.col("value")).alias("_t")).select(*fields).where(F.col("duration").isNotNull())


def time_spent(lines: DataFrame) -> DataFrame:
    """Total duration per user; repeated lines each count."""
    return parse_activity(lines).groupBy("user_id").agg(F.sum("duration").alias("total"))


def time_spent_daily(lines: DataFrame) -> DataFrame:
    """Total duration per user and log date; lines without a valid date are left out."""
    return (parse_activity(lines, keep_date=True).where(F.col("day").isNotNull())
            .groupBy("user_id", "day").agg(F.sum("duration").alias("total")))


def tsv_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` text lines, value in plain decimal."""
    return df.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"))


def write_tsv(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` lines as text files, replacing the folder's previous
    contents."""
    tsv_lines(df, key, value).write.mode("overwrite").text(path)


def _pool_address(index, seed: int):
    """Address ``index`` of a pool fixed by ``seed``: four octets from seeded hashes."""
    octet = [F.pmod(F.xxhash64(F.lit(seed), F.lit(k), index), F.lit(256)).cast("string") for k in range(4)]
    return F.concat_ws(".", *octet)


def rekey_lines(lines: DataFrame, marker: str, sites: Sequence[str], pool_size: int = 1000,
                seed: int = 0) -> DataFrame:
    """Turn lines holding ``marker`` into test traffic: each marker becomes one of
    ``sites`` and the IP of tab field 2 (after that swap) becomes one of ``pool_size``
    pooled addresses.  Choices are seeded hashes of the line text, so repeated lines
    and reruns agree.  Lines without the marker or with under three fields are dropped.
    This is not anonymisation: the rest of the line is kept.
    """
    line = F.col("value")
    site = F.element_at(F.array(*[F.lit(s) for s in sites]),
                        (F.pmod(F.xxhash64(F.lit(seed), F.lit("site"), line), F.lit(len(sites))) + 1).cast("int"))
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit("ip"), line), F.lit(pool_size))
    kept = lines.where(line.contains(marker) & (F.size(F.split(line, "\t")) >= 3))
    swapped = kept.select(F.replace(line, F.lit(marker), site).alias("_line"), pick.alias("_pick"))
    old_ip = F.get(F.split(F.col("_line"), "\t"), 2)
    new_line = F.when(old_ip == "", F.col("_line")).otherwise(
        F.replace(F.col("_line"), old_ip, _pool_address(F.col("_pick"), seed)))
    return swapped.select(new_line.alias("value"))
