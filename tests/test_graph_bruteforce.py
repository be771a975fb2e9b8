"""Graph jobs against direct computations in Python."""

import numpy as np

from hitlens.plans import social
from hitlens.sources.tables import read_table


def test_influence_matches_power_iteration(spark, tables_dirs):
    for tables_dir in tables_dirs:
        f = read_table(spark, tables_dir, "follows").collect()
        nodes = sorted({r.src for r in f} | {r.dst for r in f})
        idx = {n: i for i, n in enumerate(nodes)}
        edges = {(r.src, r.dst) for r in f if r.src != r.dst}
        n = len(nodes)
        out = np.zeros(n)
        for s, _ in edges:
            out[idx[s]] += 1
        s = np.full(n, 1.0 / n)
        for _ in range(1000):
            new = np.full(n, 0.15 / n) + 0.85 * s[out == 0].sum() / n
            for a, b in edges:
                new[idx[b]] += 0.85 * s[idx[a]] / out[idx[a]]
            if np.abs(new - s).sum() < 1e-15:
                s = new
                break
            s = new
        got = {r.user_id: r.influence for r in social.user_influence_rank(spark, tables_dir).collect()}
        assert set(got) == set(nodes)
        assert abs(sum(got.values()) - 1.0) < 1e-6
        for node, i in idx.items():
            assert abs(got[node] - s[i]) <= 1e-3 * s[i]


def test_mutual_pairs_are_symmetric_examples(spark):
    from hitlens.operators.social import follower_counts, mutual_follows
    follows = spark.createDataFrame([("a", "b"), ("a", "b"), ("c", "b"), ("b", "b"), ("b", "a"), ("c", "c")],
                                    "src string, dst string")
    users = spark.createDataFrame([("a",), ("b",)], "user_id string")
    assert sorted(tuple(r) for r in mutual_follows(follows).collect()) == [("a", "b")]
    assert sorted(tuple(r) for r in follower_counts(users, follows).collect()) == [("a", 1), ("b", 3)]


def test_skew_join_equals_plain_join(spark):
    from hitlens.operators.sizing import heavy_keys, skew_join
    from pyspark.sql import functions as F
    # A hub key holding most rows, plus a long tail; made up for the test.
    big = spark.range(0, 20000).select(F.when(F.col("id") % 3 > 0, F.lit("hub")).otherwise(
        F.concat(F.lit("k"), (F.col("id") % 500).cast("string"))).alias("k"), F.col("id"))
    lookup = spark.range(0, 400).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"),
                                        F.col("id").alias("v")).unionByName(
        spark.createDataFrame([("hub", -1)], "k string, v long"))
    heavy = heavy_keys(big, "k", max_keys=100)
    assert [r.k for r in heavy.collect()] == ["hub"]
    for how in ("inner", "left"):
        got = sorted(tuple(r) for r in skew_join(big, lookup, "k", heavy, how).collect())
        want = sorted(tuple(r) for r in big.join(lookup, "k", how).collect())
        assert got == want


def test_long_chain_is_one_component(spark):
    """The two lowest ids sit at the ends, as far apart as can be."""
    from hitlens.operators.graph import component_labels
    chain = [0, *range(2, 300), 1]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])) + [(900, 900)], "u long, v long")
    assert {r.id: r.label for r in component_labels(edges).collect()} == {**dict.fromkeys(range(300), 0), 900: 900}
