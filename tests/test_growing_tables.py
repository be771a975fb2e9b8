"""Joins and whole-graph measures whose cost must not outgrow their input."""

from pyspark.sql import functions as F

from hitlens.operators import graph
from hitlens.operators.sizing import spread_join


def test_lookup_that_grows_with_the_rows_is_not_broadcast(spark):
    rows = spark.range(1000).select((F.col("id") % 50).alias("k"), "id")
    lookup = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice"))
    joined = spread_join(rows, lookup, "k", 200_000)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert joined.where("twice = 2 * k").count() == 1000


def test_scores_take_no_more_steps_than_their_precision_needs(spark):
    n = 400
    ring = [(f"u{i}", f"u{(i + 1) % n}") for i in range(n)] + [(f"u{i}", f"u{(i + 7) % n}") for i in range(0, n, 3)]
    found = {r.user_id: r.influence for r in
             graph.influence(spark.createDataFrame(ring, "src string, dst string"), damping=0.5, max_iter=13).collect()}
    out = {}
    for src, dst in ring:
        out.setdefault(src, []).append(dst)
    exact = dict.fromkeys(out, 1 / n)
    for _ in range(60):
        step = dict.fromkeys(out, 0.5 / n)
        for src, to in out.items():
            for dst in to:
                step[dst] += 0.5 * exact[src] / len(to)
        exact = step
    assert all(abs(found[u] - s) <= 1e-4 * s for u, s in exact.items())


def test_core_numbers_where_few_users_change_in_a_round(spark):
    clique = [(f"c{i}", f"c{j}") for i in range(5) for j in range(i)]
    chain = [("c0", "p0")] + [(f"p{i}", f"p{i + 1}") for i in range(9)]  # peeled from its end, one user a round
    pairs = [(f"q{3 * i + a}", f"q{3 * i + b}") for i in range(30) for a, b in ((0, 1), (1, 2), (2, 0))]
    follows = spark.createDataFrame([*clique, *chain, *pairs, ("self", "self")], "src string, dst string")
    core = {r.user_id: r.core for r in graph.core_numbers(follows).collect()}
    assert core == {u: {"c": 4, "p": 1, "q": 2, "s": 0}[u[0]] for u in core} and len(core) == 106
