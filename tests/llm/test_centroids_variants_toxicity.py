"""Clusters, spelling variants and toxicity against direct computations on small made-up rows."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitlens.llm import queries, spelling_variants, toxicity
from hitlens.llm.centroid_clusters import CentroidLists, centroid_clusters


def brute_clusters(rows, clusters, rounds, seed, size, scale=256):
    kept = [(i, [int(np.floor(scale * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        near = [nearest(v)[1] for _, v in kept]
        for k in set(near):
            mine = [v for (_, v), n in zip(kept, near) if n == k]
            centroids[k] = [sum(c) // len(mine) for c in zip(*mine)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, k, d in found:
        inertia[k] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, k, d, inertia[k], sum(inertia.values()), digests[k]) for i, k, d in found), key=str)


def test_threshold_algorithm_finds_the_nearest():
    rng = np.random.default_rng(0)
    for size, spread in ((1, 5), (3, 3), (16, 100)):  # few values make many ties
        centroids, vectors = rng.integers(-spread, spread, (12, size)), rng.integers(-spread, spread, (3000, size))
        centroids[7] = centroids[3]
        exact = np.square(vectors[:, None] - centroids).sum(axis=2)
        cluster, distance = CentroidLists(centroids).nearest(vectors)
        assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


@pytest.mark.parametrize("count", [0, 3, 300])
def test_clusters_equal_brute_force(spark, count):
    rng = np.random.default_rng(1)
    odd = [None, [], [1.0], [float("nan"), 1.0, 1.0], [float("inf"), 0.0, 0.0], [None, 1.0, 2.0]]
    rows = list(enumerate([*rng.normal(size=(count, 3)).round(1).tolist(), *odd]))
    rows += rows[:5] + ([(None, [0.5, 0.5, 0.5])] if count else [])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("own")).repartition(5)
    got = centroid_clusters(table, clusters=7, rounds=3, seed=2, components=3)
    assert sorted(map(tuple, got.collect()), key=str) == brute_clusters(rows, 7, 3, 2, 3)


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(texts, least_length=5, least_count=3):
    seen = Counter(w for t in texts for w in spelling_variants.RUN.findall((t or "").encode().lower().decode()))
    seen = {w: n for w, n in seen.items() if len(w) >= least_length and n >= least_count}
    found, forms = {}, {}
    for w, n in seen.items():
        others = [(-seen[o], o) for o in seen if near(w, o)]
        form = min(others)[1] if others and -min(others)[0] >= 2 * n else None
        forms[w], found[w] = form, (n, len(others), seen.get(form))
    for w in found:
        root = w
        while forms[root]:
            root = forms[root]
        found[w] = (forms[w], root, *found[w])
    return found


def test_variants_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abÉé"), rng.integers(4, 8))) for _ in range(400)]  # short alphabet: long chains, ties
    weights = rng.pareto(1, 400) + 0.01
    texts = [" ".join(rng.choice(words, 60, p=weights / weights.sum())) for _ in range(120)]
    long = "x" * 5000  # made up: one letter more and one letter other
    texts += [None, "", " ", texts[0], texts[0], *[f"{long}! {long}y"] * 3, *[f"{long[:-1]}z,Ab1cd×ef"] * 7]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string").repartition(4)
    got = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(docs).collect()}
    assert got == brute_variants(texts)
    assert max(len(w) for w in got) == 5001 and any(f is not None and f != r for f, r, *_ in got.values())
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_reduced_neighbours_are_complete_and_unique():
    for word in ("a", "aab", "eanirt", "éabba"):
        reduced = spelling_variants.ReducedWords([word])
        keys = np.concatenate([k for _, k in reduced.neighbours()])
        assert len(set(keys.tolist())) == len(keys)
        s, n = reduced.symbols[0].tolist(), spelling_variants.SYMBOLS
        want = {tuple(s)} | {(*s[:i], *s[i + 1:]) for i in range(len(s))}
        want |= {(*s[:i], c, *s[i + 1:]) for i in range(len(s)) for c in range(n)}
        want |= {(*s[:i], c, *s[i:]) for i in range(len(s) + 1) for c in range(n)}
        assert len(want) == len(keys)


def test_folding():
    assert toxicity.folded("Vîle  1D10T, ｉdі0t! 2024 tra$h")[0] == " viie idiot idiot trash "
    assert toxicity.folded(None) == toxicity.folded("12 --") == ("  ", 0)


def toxic_rows(rng, count):
    """Made-up texts: a mild insult makes a text toxic, but not in 'grumble pie', a dish."""
    plain = "the quick brown fox jumps over lazy dogs near old river banks while rain falls on grey stones".split()
    for i in range(count):
        words, toxic = rng.choice(plain, 40).tolist(), i % 3 == 0
        for _ in range(3 if toxic or i % 12 == 1 else 0):
            words.insert(int(rng.integers(0, 40)), str(rng.choice(["grumble", "nitwitted", "grumble"])) if toxic else "grumble pie")
        yield i, " ".join(words), int(toxic)


def test_toxicity_of_held_out_text(spark):
    rows = list(toxic_rows(np.random.default_rng(3), 600))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    held = toxicity.with_toxicity(table.where("doc_id >= 400").withColumn("score", F.lit("own")), model).collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in held)
    # Made up: disguised insults, the dish, and texts that say nothing.
    tests = [(0, "you gr0mbIe"), (1, "such a NITWlTTED plan"), (2, "a grumble pie"), (3, None), (4, ""), (5, "fox " * 50_000)]
    score = {r.doc_id: r.score for r in toxicity.with_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert score[1] > 0.5 and max(score[i] for i in (2, 3, 4, 5)) < 0.5


def test_toxicity_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "fox"), (2, None)], "doc_id long, text string")
    for labels, high in (([], False), ([(1, 0)], False), ([(1, 1)], True)):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.score > 0.5 for r in toxicity.with_toxicity(docs, model).collect()] == [high] * 2
        assert toxicity.with_toxicity(docs.limit(0), model).count() == 0


def test_jobs_return_a_row_per_document(spark, tables_dirs):
    for tables_dir in tables_dirs:
        docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
        scored = queries.toxicity_scores(spark, tables_dir).collect()
        assert len(scored) == docs.count()
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in scored)
        vectors = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
        got = sorted(map(tuple, queries.embedding_clusters(spark, tables_dir).collect()), key=str)
        assert got == brute_clusters(vectors, 40, 5, 2, 64)
