"""Stored summaries against exact figures, and traffic breaks against trying every cut."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitlens.operators import breaks
from hitlens.operators.dedup import stored_hits
from hitlens.plans import journeys, traffic
from hitlens.sources.tables import read_table


def test_shared_visitors_near_exact(spark, tables_dirs):
    for tables_dir in tables_dirs:
        seen = defaultdict(set)
        for r in stored_hits(read_table(spark, tables_dir, "hits")).where("ip <> ''").select("app_id", "ip", "ts").collect():
            seen[dt.date(r.ts.year, (r.ts.month - 1) // 3 * 3 + 1, 1), r.app_id].add(r.ip)
        want = {(q, a, b): (len(seen[q, a] & seen[q, b]), len(seen[q, a] | seen[q, b]))
                for (q, a), (p, b) in combinations(sorted(seen), 2) if p == q}
        got = {tuple(r)[:3]: r.shared_est for r in traffic.shared_visitors(spark, tables_dir).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - both) <= max(3, 0.03 * either) for k, (both, either) in want.items())


def test_reading_times_near_exact(spark, tables_dirs):
    for tables_dir in tables_dirs:
        visits, times = defaultdict(list), defaultdict(list)
        for r in stored_hits(read_table(spark, tables_dir, "visit_hits")).where("ip <> ''").collect():
            visits[r.app_id, r.ip, r.user_agent or ""].append((r.ts, r.page, r.data_type))
        for (app_id, *_), hits in visits.items():
            view = previous = None
            for ts, page, kind in sorted(hits):
                if previous and ts - previous > dt.timedelta(minutes=30):
                    view = None
                if kind == "pageStream":
                    if view:
                        times[app_id, view[1], view[0].date().replace(day=1)].append((ts - view[0]).total_seconds())
                    view = ts, page
                previous = ts
        got = {tuple(r)[:3]: r for r in journeys.page_reading_times(spark, tables_dir).collect()}
        assert got.keys() == times.keys()
        for key, values in times.items():
            values, r = np.array(values), got[key]
            assert r.timed_views == len(values)
            for q, estimate in ((0.5, r.median_s), (0.9, r.p90_s)):
                assert (values <= estimate + 1e-9).mean() >= q - 0.02 and (values < estimate - 1e-9).mean() <= q + 0.02


def cheapest_cuts(hits, weekday):
    usual = np.array([np.mean(hits[weekday == d]) for d in weekday])
    noise = [(x - y) ** 2 / (x + y) for x, y in zip(hits, hits[1:]) if x + y]
    price = 3 * max(1, np.mean(noise) if noise else 1) * np.log(len(hits))

    def cost(cuts):
        runs = [(hits[i:j].sum(), usual[i:j].sum()) for i, j in zip([0, *cuts], [*cuts, len(hits)])]
        return sum(2 * n * np.log(b / n) for n, b in runs if n) + price * len(cuts)

    return min((round(cost(c), 6), k, c) for k in range(4) for c in combinations(range(1, len(hits)), k))


@pytest.mark.parametrize("seed", range(6))
def test_breaks_equal_trying_every_cut(seed):
    rng = np.random.default_rng(seed)
    hits = rng.poisson(np.repeat([20, [60, 20][seed % 2], 0, 35], 6)).astype(float)
    weekday = np.arange(24) % 7
    found, _, _ = breaks.break_days(hits, weekday)
    assert tuple(found) == cheapest_cuts(hits, weekday)[2]


def test_breaks_of_made_up_sites(spark):
    """Made-up sites: one that doubles on a Wednesday with a day off, one steady, one seen on a single day."""
    start, rows = dt.date(2025, 1, 1), []
    for i in range(90):
        rows += [("rising", i, n) for n in range(0 if i == 70 else 100 if i < 42 else 200)] + [("steady", i, n) for n in range(50)]
    rows += [("new", 3, 1), ("new", -20089, 0)]  # the last one at time 0
    hits = spark.createDataFrame(rows, "app_id string, d long, n long").select("app_id", F.timestamp_millis(
        (F.lit((start - dt.date(1970, 1, 1)).days) + F.col("d")) * 86_400_000 + F.col("n")).alias("ts"))
    got = breaks.traffic_breaks(hits).collect()
    assert {r.app_id for r in got} == {"rising"} and got[0].day == start + dt.timedelta(42)
    assert all(r.level_before != r.level_after for r in got)
    assert breaks.traffic_breaks(hits.limit(0)).count() == 0
