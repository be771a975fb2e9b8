"""Shared credit against walking every journey and solving the chain's equations directly."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitlens.functions.referrer import URL_HOST_PATTERN, referrer_host
from hitlens.operators import credit
from hitlens.operators.dedup import stored_hits
from hitlens.plans import journeys
from hitlens.sources.tables import read_table

BUTTON = "div#buy-button"


def walked(stored):
    """Journeys per site, as (hosts, converted)."""
    host = F.when(F.col("referrer").rlike(URL_HOST_PATTERN), referrer_host(F.col("referrer")))
    visits, found = defaultdict(list), defaultdict(list)
    for r in stored.where("ip <> ''").withColumn("host", host).collect():
        visits[r.app_id, r.ip, r.user_agent or ""].append((r.ts, r.host, r.data_type == "clickStream" and r.click_div == BUTTON))
    for (app_id, *_), hits in visits.items():
        hosts = []
        for _, host, converts in sorted(hits, key=lambda x: x[0]):
            hosts += [host] if host else []
            if converts:
                found[app_id].append((hosts, True))
                hosts = []
        found[app_id].append((hosts, False))
    return {site: kept for site, all_ in found.items() if (kept := [j for j in all_ if j[0]])}


def solved(site):
    """Host to (journeys, credit)."""
    steps = Counter()
    for hosts, converted in site:
        path = ["<start>", *hosts, "<converted>" if converted else "<lost>"]
        steps.update(zip(path, path[1:]))
    hosts = sorted({h for path, _ in site for h in path})
    states = ["<start>", *hosts]
    out = {a: sum(n for (b, _), n in steps.items() if a == b) for a in states}

    def chance(without=None):
        moves = np.array([[steps[a, b] / out[a] if b != without else 0 for b in states] for a in states])
        return np.linalg.solve(np.eye(len(states)) - moves, [steps[a, "<converted>"] / out[a] for a in states])[0]

    loss = {h: chance() - chance(h) for h in hosts}
    won = sum(converted for _, converted in site)
    return {h: (sum(h in path for path, _ in site), won * loss[h] / sum(loss.values()) if won else 0.0) for h in hosts}


def compare(got, stored):
    want = {(site, h): v for site, found in walked(stored).items() for h, v in solved(found).items()}
    got = {(r.app_id, r.referrer_host): (r.journeys, r.credit) for r in got.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == (want[k][0], pytest.approx(want[k][1], abs=1e-6)) for k in want)
    return got


def test_credit_equals_direct_solution(spark, tables_dirs):
    for tables_dir in tables_dirs:
        assert compare(journeys.source_credit(spark, tables_dir), stored_hits(read_table(spark, tables_dir, "visit_hits")))


def test_credit_with_many_hosts(spark):
    """Made-up visits: more hosts than one task takes, journeys over several hours, hosts seen twice in a row."""
    rng = np.random.default_rng(3)
    start = dt.datetime(2025, 3, 1)
    rows = [("shop" if i % 9 else "quiet", start + dt.timedelta(minutes=7 * i), f"10.0.0.{rng.integers(12)}", None,
             "clickStream" if i % 9 and rng.random() < 0.2 else "pageStream", BUTTON,
             f"https://h{int(rng.integers(1, 11) ** 2 + rng.integers(3))}.example/" if rng.random() < 0.7 else None) for i in range(1500)]
    hits = spark.createDataFrame(rows, "app_id string, ts timestamp, ip string, user_agent string, data_type string, "
                                       "click_div string, referrer string")
    before = credit.HOSTS_PER_TASK
    credit.HOSTS_PER_TASK = 7
    try:
        got = compare(credit.source_credit(hits, BUTTON), hits)
    finally:
        credit.HOSTS_PER_TASK = before
    assert all(value == 0 for (site, _), (_, value) in got.items() if site == "quiet")
    assert credit.source_credit(hits.limit(0), BUTTON).count() == 0
