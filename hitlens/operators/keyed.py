"""Keyed changes applied to whole tables: puts, deletes, retractions, key ranges.

A change log row is (seq, key, action, field, column values...).  Rows that share a
``seq`` are copies of one change and count once.  Nothing here updates files in
place; every function returns the new table as a DataFrame for the caller to write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .dedup import first_per_key, latest_per_key

VALUE_FIELDS = ["name", "email", "password"]
_OLDEST = -(2 ** 63)


def latest_change(changes: DataFrame, key: str = "user_id", order: str = "seq") -> DataFrame:
    return latest_per_key(changes, [key], [order])


def first_change(changes: DataFrame, key: str = "user_id", order: str = "seq") -> DataFrame:
    return first_per_key(changes, [key], [order])


def scan_range(df: DataFrame, key: str, start: str, stop: str, columns: Sequence[str]) -> DataFrame:
    """Rows with start <= key < stop (binary string order) and at least one of
    ``columns`` non-null, projected to the key and ``columns``."""
    k = F.col(key)
    return (df.where((k >= F.lit(start)) & (k < F.lit(stop))).select(key, *columns)
            .dropna(how="all", subset=list(columns)))


def delete_keys(base: DataFrame, keys: DataFrame, key: str = "user_id") -> DataFrame:
    """``base`` without the rows whose key appears in ``keys``."""
    return base.join(keys.select(key), key, "left_anti")


def upsert(base: DataFrame, puts: DataFrame, key: str, columns: Sequence[str], order: str = "seq") -> DataFrame:
    """Apply sparse puts: per key and column, the highest-``order`` non-null value wins;
    a null means "not supplied" and keeps the stored value.  Keys only in ``puts``
    become new rows with the other columns null."""
    latest = puts.groupBy(key).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_new_{c}") for c in columns])
    joined = base.join(latest, key, "full")
    out = []
    for c in base.columns:
        out.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in columns else F.col(c))
    return joined.select(*out)


SEQ_CHUNK = 1 << 20


def _surviving_versions(events: DataFrame, chunk_width: int = SEQ_CHUNK) -> DataFrame:
    """Resolve version stacks.  ``events`` holds (user_id, field, seq, kind, value) with
    kind +1 for a new version and -1 for a retraction that removes the newest version
    still present below it.  With B the running sum of kinds in seq order, a version
    survives unless B later drops below the value it had right after that version.
    Returns per (user_id, field) the value of the newest surviving version, or null.

    Windows run inside chunks of ``chunk_width`` consecutive seq numbers, so one user
    with a huge change log is spread over many tasks; a per-chunk table (one row per
    user, field and chunk) carries the running sum into each chunk and the minimum of
    B over all later chunks back.
    """
    group = ["user_id", "field"]
    seq = F.col("seq")
    chunked = events.withColumn("_chunk", F.floor(seq / F.lit(chunk_width)).cast("long"))
    keys = group + ["_chunk"]
    in_chunk = Window.partitionBy(*keys).orderBy("seq")
    local = (chunked.withColumn("_local", F.sum("kind").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_local_later", F.min("_local").over(in_chunk.rowsBetween(1, Window.unboundedFollowing))))
    over_chunks = Window.partitionBy(*group).orderBy("_chunk")
    chunks = (local.groupBy(*keys).agg(F.sum("kind").alias("_total"), F.min("_local").alias("_low"))
              .withColumn("_carry", F.coalesce(F.sum("_total").over(
                  over_chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_after", F.min(F.col("_carry") + F.col("_low")).over(
                  over_chunks.rowsBetween(1, Window.unboundedFollowing)))
              .select(*keys, "_carry", "_after"))
    scored = local.join(chunks, keys)
    balance = F.col("_carry") + F.col("_local")
    later = F.least(F.col("_carry") + F.col("_local_later"), F.col("_after"))
    survives = (F.col("kind") == 1) & (later.isNull() | (later >= balance))
    return scored.groupBy(*group).agg(F.max_by("value", F.when(survives, seq)).alias("value"))


def _events(log: DataFrame) -> DataFrame:
    """Version events of a change log in one pass: every non-null column of a put is a
    new version (+1); a retraction of a value field removes one (-1); other rows give
    nothing."""
    action = F.col("action")
    entries = [F.when((action == "put") & F.col(f).isNotNull(),
                      F.struct(F.lit(f).alias("field"), F.lit(1).alias("kind"), F.col(f).alias("value")))
               for f in VALUE_FIELDS]
    entries.append(F.when((action == "retract") & F.col("field").isin(VALUE_FIELDS),
                          F.struct(F.col("field").alias("field"), F.lit(-1).alias("kind"),
                                   F.lit(None).cast("string").alias("value"))))
    return (log.select("user_id", "seq", F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e").isNotNull())
            .select("user_id", "e.field", "seq", "e.kind", "e.value"))


def resolve_retractions(changes: DataFrame) -> DataFrame:
    """(user_id, field, value) after retractions expose older put values; deletes are
    ignored.  One row per user and field with a put version or a retraction."""
    return _surviving_versions(_events(changes.distinct()))


def replay(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay puts, deletes and retractions onto ``users`` in ``seq`` order.

    A delete wipes the user and every version, so only changes after a user's last
    delete matter.  Stored values are the oldest versions unless a delete came later.
    Retractions act only while the user exists.  The result has one row per user that
    exists at the end; recreated users have null post_count and tagged.
    """
    log = checkpointed(changes.distinct())
    last_delete = (log.where(F.col("action") == "delete").groupBy("user_id")
                   .agg(F.max("seq").alias("_del")))
    after = (log.join(last_delete, "user_id", "left")
             .where(F.col("_del").isNull() | (F.col("seq") > F.col("_del"))))
    first_put = (after.where(F.col("action") == "put").groupBy("user_id")
                 .agg(F.min("seq").alias("_put")))
    state = (last_delete.join(first_put, "user_id", "full")
             .join(users.select("user_id", F.lit(True).alias("_stored")), "user_id", "full"))
    kept_row = F.col("_del").isNull() & F.coalesce(F.col("_stored"), F.lit(False))
    state = state.select("user_id", kept_row.alias("_kept"), "_put")

    initial = (users.join(state.where("_kept").select("user_id"), "user_id", "left_semi")
               .select("user_id", F.lit(_OLDEST).cast("long").alias("seq"), F.lit("put").alias("action"),
                       F.lit(None).cast("string").alias("field"), *VALUE_FIELDS))
    # Retractions count only while the user exists; puts always count.
    effective = (after.join(state, "user_id")
                 .where((F.col("action") != "retract") | F.col("_kept")
                        | (F.col("_put").isNotNull() & (F.col("_put") < F.col("seq"))))
                 .select("user_id", "seq", "action", "field", *VALUE_FIELDS))
    events = _events(initial.unionByName(effective))
    values = (_surviving_versions(events).groupBy("user_id")
              .pivot("field", VALUE_FIELDS).agg(F.first("value")))
    existing = state.where(F.col("_kept") | F.col("_put").isNotNull()).select("user_id", "_kept")
    kept_cols = users.select("user_id", "post_count", "tagged")
    out = (existing.join(values, "user_id", "left").join(kept_cols, "user_id", "left"))
    return out.select("user_id", *[F.col(f) for f in VALUE_FIELDS],
                      F.when(F.col("_kept"), F.col("post_count")).alias("post_count"),
                      F.when(F.col("_kept"), F.col("tagged")).alias("tagged"))


def apply_increments(base: DataFrame, deltas: DataFrame, key: str, counter: str) -> DataFrame:
    """Add per-key increments to a counter column: every ``deltas`` row is +1 for its
    key (a ``delta`` column, when present, gives the amount).  An absent counter reads
    as 0; keys only in ``deltas`` become new rows with the other columns null."""
    amount = F.col("delta") if "delta" in deltas.columns else F.lit(1)
    summed = deltas.groupBy(key).agg(F.sum(amount).alias("_inc"))
    joined = base.join(summed, key, "full")
    return joined.select(*[
        (F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col("_inc"), F.lit(0))).cast("long").alias(c)
        if c == counter else F.col(c) for c in base.columns])
