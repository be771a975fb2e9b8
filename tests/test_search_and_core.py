"""Post search against reference SQL, and the core of the follow graph against peeling."""

from collections import defaultdict

from pyspark.sql import functions as F

from hitlens.operators import graph, search
from hitlens.plans import social, social_sql
from hitlens.sources.tables import read_table

from .compare import assert_same, duck


def test_search_matches_reference(spark, tables_dirs):
    for tables_dir in tables_dirs:
        assert_same(social.search_posts(spark, tables_dir), duck(tables_dir), social_sql.SEARCH_POSTS_SQL, tables_dir)


def test_ties_and_later_searches(spark, tmp_path):
    """Made-up posts: equal scores, texts that only differ in case, repeated and wordless posts."""
    rows = [("b", "1", "red fox"), ("a", "1", "Red fox"), ("a", "1", "red fox"), ("a", "2", "red FOX"), ("a", "2", "red FOX"),
            ("c", "3", "grey owl"), ("d", "4", None), ("d", "5", "?!"), ("e", "6", "")]
    posts = spark.createDataFrame(rows, "user_id string, d string, text string").select(
        "user_id", F.to_timestamp(F.concat(F.lit("2025-01-0"), "d")).alias("ts"), "text")
    search.index_posts(posts, str(tmp_path))
    got = search.search(posts, str(tmp_path), ["FOX fox", "owl!", "none", ""], k=3).collect()
    assert sorted((r.search, r.position, r.user_id, r.text) for r in got) == [
        ("FOX fox", 1, "a", "red FOX"), ("FOX fox", 2, "a", "Red fox"), ("FOX fox", 3, "a", "red fox"), ("owl!", 1, "c", "grey owl")]
    search.index_posts(posts.limit(0), f"{tmp_path}/empty")
    assert search.search(posts, f"{tmp_path}/empty", ["fox"]).count() == 0


def peeled(edges):
    near = defaultdict(set)
    for a, b in edges:
        near[a], near[b]
        if a != b:
            near[a].add(b)
            near[b].add(a)
    links, core, k = {v: len(n) for v, n in near.items()}, {}, 0
    while near:
        v = min(near, key=lambda v: len(near[v]))
        k = core[v] = max(k, len(near[v]))
        for other in near.pop(v):
            near[other].discard(v)
    return {v: (links[v], core[v]) for v in links}


def test_core_equals_peeling(spark, tables_dirs):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(12)]
    clique = [(f"k{i}", f"k{j}") for i in range(6) for j in range(6)]  # with self-edges and both directions
    made_up = [*chain, *clique, ("k0", "c0"), ("alone", "alone"), *[("hub", f"h{i}") for i in range(50)]]
    tables = [spark.createDataFrame(made_up, "src string, dst string")]
    for follows in tables + [read_table(spark, d, "follows") for d in tables_dirs]:
        got = {r.user_id: (r.links, r.core) for r in graph.core_numbers(follows).collect()}
        assert got == peeled([tuple(r) for r in follows.collect()])
    assert graph.core_numbers(tables[0].limit(0)).count() == 0
