"""Credit for conversions, shared among all outside hosts that brought the visitor there.

Visits form a Markov chain: from the start over the hosts of a visitor's arrivals to
``converted`` or ``lost``.  A host's credit follows from what the site would lose without it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.referrer import URL_HOST_PATTERN, referrer_host
from ..session import checkpointed
from .journeys import _clicked
from .sessions import VISITOR, visitor_hits

HOSTS_PER_TASK = 64


def journey_arrivals(stored: DataFrame, element: str) -> DataFrame:
    """Arrivals from outside with their journey (the visitor's clicks on ``element`` before it),
    whether that ends with such a click, and ``next``, the host of the journey's next arrival."""
    host = F.when(F.col("referrer").rlike(URL_HOST_PATTERN), referrer_host(F.col("referrer")))
    hits = checkpointed(visitor_hits(stored, _clicked(element).alias("converts"), host.alias("host"))
                        .where(F.col("converts") | F.col("host").isNotNull()).drop("ts"))
    hour, visitor = [*VISITOR, "chunk"], Window.partitionBy(*VISITOR)
    clicks = (hits.groupBy(*hour).agg(F.count_if("converts").alias("_here"))
              .select(*hour, F.sum("_here").over(visitor).alias("_all"),
                      (F.sum("_here").over(visitor.orderBy("chunk")) - F.col("_here")).alias("_earlier")))
    so_far = F.count_if("converts").over(Window.partitionBy(*hour).orderBy("ms")) - F.col("converts").cast("int")
    arrivals = (hits.withColumn("_so_far", so_far).where("host is not null").join(clicks, hour)
                .select(*hour, "ms", "host", (F.col("_earlier") + F.col("_so_far")).alias("journey"), "_all")
                .withColumn("converted", F.col("journey") < F.col("_all")).drop("_all"))
    part = [*VISITOR, "journey", "chunk"]
    later = (arrivals.groupBy(*part).agg(F.min_by("host", "ms").alias("_first"))
             .withColumn("_later", F.lead("_first").over(Window.partitionBy(*VISITOR, "journey").orderBy("chunk"))).drop("_first"))
    following = F.coalesce(F.lead("host").over(Window.partitionBy(*part).orderBy("ms")), F.col("_later"))
    return arrivals.join(later, part).withColumn("next", following).drop("_later")


def conversion_chance(start: np.ndarray, source: np.ndarray, target: np.ndarray, chance: np.ndarray, won: np.ndarray,
                      without: int | None = None) -> float:
    """Chance to get from the start to a conversion, if steps into the host ``without`` are lost.

    ``start`` and ``won`` hold each host's chance to be the first and to be followed by a
    conversion; the other three arrays hold the steps between hosts.
    """
    reached, change = np.zeros(len(won)), 1.0
    while change > 1e-13:
        after = won + np.bincount(source, chance * reached[target], len(won))
        if without is not None:
            after[without] = 0
        reached, change = after, np.abs(after - reached).max()
    return float(start @ reached)


def _losses(steps: pd.DataFrame) -> pd.DataFrame:
    """What the site of ``steps`` would lose without each host of this block."""
    names = pd.Index(steps["host"].unique())
    source, between = names.get_indexer(steps["host"]), steps["next"].notna().to_numpy()
    n = steps["n"].to_numpy(float)
    target = names.get_indexer(steps["next"][between])
    visits = np.bincount(source, n, len(names))
    first = visits - np.bincount(target, n[between], len(names))
    won = np.bincount(source, steps["won"].to_numpy(float), len(names))
    # Staying on a host changes no chance of what comes after it, but slows the rounds.
    moves = source[between] != target
    stays = np.bincount(target[~moves], n[between][~moves], len(names))
    leaves = visits - stays
    chain = (first / first.sum(), source[between][moves], target[moves],
             n[between][moves] / leaves[source[between][moves]], won / leaves)
    total = conversion_chance(*chain)
    mine = names.get_indexer(steps["host"][steps["host_block"] == steps["block"]].unique())
    return pd.DataFrame({"app_id": steps["app_id"].iloc[0], "referrer_host": names[mine],
                         "loss": [max(total - conversion_chance(*chain, without=i), 0.0) for i in mine]})


def source_credit(stored: DataFrame, element: str) -> DataFrame:
    """Per site and outside host: journeys with an arrival from it, and its share of the
    journeys that end with a click on ``element``.

    A site's distinct steps go to one task for every ``HOSTS_PER_TASK`` of its hosts.
    """
    arrivals = checkpointed(journey_arrivals(stored, element))
    steps = checkpointed(arrivals.groupBy("app_id", "host", "next").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("next").isNull() & F.col("converted")).alias("won")))
    sites = steps.groupBy("app_id").agg(F.ceil(F.count_distinct("host") / HOSTS_PER_TASK).alias("blocks"), F.sum("won").alias("_won"))
    dealt = (steps.join(sites, "app_id").withColumn("host_block", F.pmod(F.xxhash64("host"), F.col("blocks")))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks", "_won"))
    losses = dealt.groupBy("app_id", "block").applyInPandas(_losses, "app_id string, referrer_host string, loss double")
    held = (arrivals.select(*VISITOR, "journey", F.col("host").alias("referrer_host")).distinct()
            .groupBy("app_id", "referrer_host").agg(F.count(F.lit(1)).alias("journeys")))
    share = F.col("loss") / F.sum("loss").over(Window.partitionBy("app_id"))
    return (held.join(losses, ["app_id", "referrer_host"]).join(sites, "app_id")
            .select("app_id", "referrer_host", "journeys",
                    F.when(F.col("_won") > 0, F.col("_won") * share).otherwise(0.0).alias("credit")))
