"""Frequent page paths, visitors online and return likelihood against direct computations."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from hitlens.operators import paths, returns
from hitlens.operators.dedup import stored_hits
from hitlens.plans import journeys, journeys_sql
from hitlens.sources.tables import read_table
from hitlens.streaming import online

from .compare import assert_same, duck

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
HITS = "app_id string, ip string, user_agent string, ts timestamp, page string, data_type string"


def test_paths_match_reference(spark, tables_dirs):
    for tables_dir in tables_dirs:
        assert_same(journeys.frequent_page_paths(spark, tables_dir), duck(tables_dir), journeys_sql.FREQUENT_PAGE_PATHS_SQL, tables_dir)


def test_paths_of_long_sessions(spark):
    """Made-up visits of many hours over few pages: dropping views must not change any count."""
    rng = random.Random(5)
    rows, sessions = [], []
    for visitor in range(14):
        pages = [rng.choice(["a", "b", "c", ""][:2 + visitor % 3]) for _ in range(6 if visitor % 2 else 26)]
        sessions.append(pages)
        rows += [("s", f"i{visitor}", None, START + dt.timedelta(minutes=29 * i, milliseconds=visitor), page, "pageStream")
                 for i, page in enumerate(pages)]
    want = Counter(path for pages in sessions for path in {p for n in range(2, 6) for p in combinations(pages, n)})
    got = paths.frequent_page_paths(spark.createDataFrame(rows, HITS), min_sessions=4).collect()
    assert {tuple(r.path): r.sessions for r in got} == {p: n for p, n in want.items() if n >= 4}
    assert all(abs(r.share - r.sessions / 14) < 1e-12 for r in got)
    assert paths.frequent_page_paths(spark.createDataFrame([], HITS)).count() == 0


def test_late_hit_joins_sessions(spark, tmp_path):
    """Made-up hits: 30 minutes keep a visitor online, one millisecond more does not, until a late hit arrives between."""
    def hits(*ms):
        return spark.createDataFrame([("s", "i", None, START + dt.timedelta(milliseconds=m), "p", "") for m in ms], HITS)

    root = str(tmp_path)
    for name, schema in (("active", online.ACTIVE_SCHEMA), ("counts", online.COUNT_SCHEMA)):
        online.store.ensure_table(spark, f"{root}/{name}", schema, ["day"])
    half_hour = 30 * 60_000
    for arriving, minutes in (([0, half_hour], 31), ([2 * half_hour + 1], 32), ([half_hour + 60_000], 61), ([0], 61)):
        online.merge_batch(hits(*arriving), root)
        found = online.read_online(spark, root).collect()
        assert len(found) == minutes and {r.online for r in found} == {1}


def test_return_likelihood(spark, tables_dirs):
    """Outcomes equal a direct computation; likelihoods use nothing that happens later."""
    cutoff = journeys.RETURNS_CUTOFF
    for tables_dir in tables_dirs:
        scored = journeys.visitor_return_likelihood(spark, tables_dir)
        assert_same(scored.drop("likelihood"), duck(tables_dir), journeys_sql.RETURNED_SQL, tables_dir)
        assert all(0 <= r.likelihood <= 1 for r in scored.collect())
    stored = stored_hits(read_table(spark, tables_dirs[-1], "visit_hits"))
    model, later = returns.fit_returns(stored, cutoff), cutoff + dt.timedelta(days=30)
    key = ["app_id", "ip", "user_agent", "session_start"]
    whole = {tuple(r[k] for k in key): r.likelihood for r in returns.return_likelihood(stored, model, cutoff).collect()}
    # Sessions over by then keep their likelihood when everything later is missing.
    part = returns.return_likelihood(stored.where(F.col("ts") < F.lit(later)), model, cutoff)
    early = part.where(F.col("session_start") < F.lit(later - dt.timedelta(days=1))).collect()
    assert early and all(abs(whole[tuple(r[k] for k in key)] - r.likelihood) < 1e-9 for r in early)


def test_return_likelihood_learns_and_handles_no_rows(spark):
    """Made-up visitors: some come daily, others every twelve days."""
    rows = [("s", f"{every}-{v}", None, START + dt.timedelta(days=d, minutes=v), "p", "pageStream")
            for every in (1, 12) for v in range(20) for d in range(0, 120, every)]
    hits, cutoff = spark.createDataFrame(rows, HITS), START + dt.timedelta(days=60)
    scored = returns.return_likelihood(hits, returns.fit_returns(hits, cutoff), cutoff).where("returned is not null").collect()
    assert scored and all((r.likelihood > 0.5) == r.returned == r.ip.startswith("1-") for r in scored)
    assert returns.fit_returns(hits.limit(0), cutoff) is None
    assert returns.return_likelihood(hits.limit(0), None, cutoff).count() == 0
