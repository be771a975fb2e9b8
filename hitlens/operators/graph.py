"""Whole-graph measures of the follow graph, as iterated DataFrame joins.

Each iteration is a join plus a grouped aggregate; partial aggregation combines the
contributions to a heavily followed account inside each task.  Iterations are cut
from their lineage with checkpoints in the shared checkpoint folder, so plans stay
small and a lost executor only recomputes the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import Workspace, checkpointed
from .sizing import heavy_keys, skew_join, spread_join


def nodes_of(follows: DataFrame) -> DataFrame:
    return (follows.select(F.col("src").alias("id"))
            .unionByName(follows.select(F.col("dst").alias("id"))).distinct())


def _numbered(follows: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """(nodes: id, node) and the distinct edges without self-edges (src, dst) between their
    numbers, which are shorter to move than ids in every later step."""
    nodes = work.keep(nodes_of(follows).withColumn("node", F.monotonically_increasing_id()))
    edges = work.keep(follows.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    n_edges = edges.count()
    for end in ("src", "dst"):
        edges = (spread_join(edges, nodes.select(F.col("id").alias(end), F.col("node").alias("_to")), end, n_edges)
                 .drop(end).withColumnRenamed("_to", end))
    return nodes, work.keep(edges.select("src", "dst"))


def influence(follows: DataFrame, damping: float = 0.85, rel_tol: float = 1e-4,
              max_iter: int = 500) -> DataFrame:
    """Damped random-surfer score (PageRank) of every id in ``follows``.

    Edges are the distinct pairs without self-edges.  Mass of accounts that follow no
    one is spread evenly over all nodes.  Returns (user_id, influence); scores sum to 1.

    Stopping rule: the solution is the sum of what the even share b = (1−d)/N of every node
    passes on in 0, 1, 2, ... steps.  If a step changed no score by more than ε·b, all later
    steps together change none by more than ε times what b passes on to it, so every score
    is within ε = ``rel_tol`` of its exact value, relative to itself.
    """
    work = Workspace(follows.sparkSession, "influence")
    nodes, edges = _numbered(follows, work)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("user_id"), F.lit(0.0).alias("influence"))
    out_deg = work.keep(edges.groupBy("src").agg(F.count(F.lit(1)).alias("out")))
    # Edges never change: they are partitioned by src once, which checkpoints keep.
    # Edges of hubs are spread over all partitions and meet a broadcast of the hubs' ranks.
    hubs = work.keep(heavy_keys(edges, "src"))
    of_hubs = checkpointed(edges.join(F.broadcast(hubs), "src", "left_semi").repartition("src", "dst"))
    of_others = checkpointed(edges.join(F.broadcast(hubs), "src", "left_anti").repartition("src"))
    rank = work.keep(nodes.join(out_deg.withColumnRenamed("src", "node"), "node", "left")
                     .select("node", "out", F.lit(1.0 / n).alias("r")))
    dangling_mass = rank.where("out is null").agg(F.sum("r")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        given = rank.where("out is not null").select(F.col("node").alias("src"), (F.col("r") / F.col("out")).alias("w"))
        hub_given = F.broadcast(given.join(F.broadcast(hubs), "src", "left_semi"))
        contrib = (of_hubs.join(hub_given, "src").unionByName(of_others.join(given, "src"))
                   .groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("c")))
        new = work.keep(
            rank.select("node", "out", F.col("r").alias("old")).join(contrib, "node", "left")
            .select("node", "out", "old",
                    (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n))).alias("r")))
        stats = new.agg(F.max(F.abs(F.col("r") - F.col("old"))).alias("delta"),
                        F.sum(F.when(F.col("out").isNull(), F.col("r"))).alias("dangling")).first()
        rank = new.drop("old")
        dangling_mass = stats.dangling or 0.0
        if stats.delta <= rel_tol * base:
            break
    else:
        raise RuntimeError(f"scores still moved by {stats.delta} after {max_iter} steps")
    scores = work.keep(nodes.join(rank, "node").select(F.col("id").alias("user_id"), F.col("r").alias("influence")))
    work.drop(last=1)
    return scores


def component_labels(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (u, v): (id, label), label being the
    smallest id reachable.  Self-edges keep their node; null ends are ignored.

    Random contraction: each round every node picks the node that hashes lowest among
    itself and its neighbours, and edges move to the picked nodes.  The graph shrinks by
    a constant factor on average whatever its shape, so a chain of a million nodes takes
    some twenty rounds; it ends when no edge is left, and then the picks are composed.
    """
    work = Workspace(edges.sparkSession, "components")
    edges = edges.select("u", "v").where(F.col("u").isNotNull() & F.col("v").isNotNull())
    rest = work.keep(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
                        .distinct())
    nodes = rest.where(F.col("u") == F.col("v")).select(F.col("u").alias("id"))
    rest = rest.where(F.col("u") != F.col("v"))
    rounds, n_nodes = [], 0
    while n_edges := rest.count():
        order = F.xxhash64(F.lit(len(rounds)), F.col("u")), F.xxhash64(F.lit(len(rounds)), F.col("v"))
        picks = work.keep(
            rest.groupBy("u").agg(F.min(F.struct(order[1].alias("h"), F.col("v").alias("id"))).alias("m"))
            .select(F.col("u").alias("id"),
                    F.least(F.struct(order[0].alias("h"), F.col("u").alias("id")), "m")["id"].alias("pick")))
        for end in ("u", "v"):
            rest = (spread_join(rest, picks.select(F.col("id").alias(end), F.col("pick").alias("_to")), end, n_edges)
                    .drop(end).withColumnRenamed("_to", end))
        rest = work.keep(rest.where(F.col("u") != F.col("v")).select("u", "v").distinct())
        rounds.append(picks)
        n_nodes = n_nodes or picks.count()
    if not rounds:
        return nodes.select("id", F.col("id").alias("label"))
    roots = rounds.pop()
    while rounds:
        above = roots.select(F.col("id").alias("pick"), F.col("pick").alias("_root"))
        picks = rounds.pop()
        roots = work.keep(spread_join(picks, above, "pick", n_nodes, "left")
                             .select("id", F.coalesce("_root", "pick").alias("pick")))
    lowest = roots.groupBy("pick").agg(F.min("id").alias("label"))
    found = spread_join(roots, lowest, "pick", n_nodes).select("id", "label")
    alone = nodes.join(found, "id", "left_anti").select("id", F.col("id").alias("label"))
    labels = work.keep(found.unionByName(alone))
    work.drop(last=1)
    return labels


def components(follows: DataFrame) -> DataFrame:
    """Weakly connected components: (user_id, component, size), component being the
    smallest id (binary order) reachable ignoring direction."""
    labels = component_labels(follows.select(F.col("src").alias("u"), F.col("dst").alias("v"))
                              .unionByName(nodes_of(follows).select(F.col("id").alias("u"), F.col("id").alias("v"))))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (skew_join(labels, sizes, "label", heavy_keys(labels, "label"))
            .select(F.col("id").alias("user_id"), F.col("label").alias("component"), "size"))


def core_numbers(follows: DataFrame) -> DataFrame:
    """(user_id, links, core) of every id in ``follows``: how many others it is linked to in either
    direction, and the largest k for which it is in a group whose members all have k links inside.

    Every user starts with their number of links and then takes the largest k for which k of
    the linked users have at least k, until nothing changes.  Only users linked to someone who
    changed are looked at again, and their neighbours' numbers are counted before they are
    brought together, so a hub is never one group of all its links.  A round shrinks the graph from its
    rim: dense graphs take few rounds, a long chain as many as half its length.
    """
    work = Workspace(follows.sparkSession, "core")
    nodes, edges = _numbered(follows, work)
    links = work.keep(edges.select(F.col("src").alias("id"), F.col("dst").alias("other"))
                      .unionByName(edges.select(F.col("dst").alias("id"), F.col("src").alias("other"))).distinct())
    degrees = work.keep(links.groupBy("id").agg(F.count(F.lit(1)).alias("links")))
    n_linked = degrees.count()
    hubs = work.keep(heavy_keys(links, "other"))
    core, changed = degrees.withColumnRenamed("links", "core"), None
    at_least = Window.partitionBy("id").orderBy(F.col("held").desc())
    while True:
        held = core.select(F.col("id").alias("other"), F.col("core").alias("held"))
        if changed is None:
            seen = skew_join(links, held, "other", hubs)
        else:
            # A user's number can only fall if that of someone linked fell below it.
            fell = links.join(changed.select(F.col("id").alias("other"), F.col("core").alias("low")), "other")
            near = work.keep(fell.groupBy("id").agg(F.min("low").alias("low")).join(core, "id").where("low < core").select("id"))
            seen = links.join(near, "id").join(held, "other")
        counts = (seen.groupBy("id", "held").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("n", F.sum("n").over(at_least)))
        lower = counts.groupBy("id").agg(F.max(F.least("held", "n")).alias("lower"))
        step = work.keep(core.join(lower, "id", "left").select(
            "id", F.least("core", "lower").alias("core"), F.coalesce(F.col("lower") < F.col("core"), F.lit(False)).alias("changed")))
        core, changed = step.select("id", "core"), step.where("changed").select("id", "core")
        n_changed = changed.count()
        if not n_changed:
            break
        if n_changed > n_linked // 20:  # most users are near one of them
            changed = None
    zero = F.lit(0).cast("long")
    found = work.keep(nodes.join(degrees.withColumnRenamed("id", "node"), "node", "left")
                      .join(core.withColumnRenamed("id", "node"), "node", "left").select(
        F.col("id").alias("user_id"), F.coalesce("links", zero).alias("links"), F.coalesce("core", zero).alias("core")))
    work.drop(last=1)
    return found
