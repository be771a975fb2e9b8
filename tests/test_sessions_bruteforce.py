"""Visitor sessions against a direct walk over each visitor's hits."""

import datetime as dt

from hitlens.operators.sessions import sessions
from hitlens.plans import traffic
from hitlens.operators.dedup import stored_hits
from hitlens.sources.tables import read_table

GAP = dt.timedelta(minutes=30)


def walk(rows):
    by_visitor = {}
    for r in rows:
        if r.ip is None or r.ip == "":
            continue
        by_visitor.setdefault((r.app_id, r.ip, r.user_agent or ""), []).append((r.ts, r.page))
    out = []
    for v, hits in by_visitor.items():
        hits.sort()
        cur = [hits[0]]
        for h in hits[1:]:
            if h[0] - cur[-1][0] > GAP:
                out.append((*v, cur[0][0], cur[-1][0], len(cur), cur[0][1], cur[-1][1]))
                cur = [h]
            else:
                cur.append(h)
        out.append((*v, cur[0][0], cur[-1][0], len(cur), cur[0][1], cur[-1][1]))
    return sorted(out, key=str)


def test_sessions_match_walk(spark, tables_dirs):
    for tables_dir in tables_dirs:
        stored = stored_hits(read_table(spark, tables_dir, "hits")).collect()
        got = sorted((tuple(r) for r in traffic.visitor_sessions(spark, tables_dir).collect()), key=str)
        assert got == walk(stored)


def test_gap_boundaries_and_midnight(spark):
    base = dt.datetime(2025, 1, 1, 23, 40)
    times = [base, base + GAP, base + GAP * 2 + dt.timedelta(milliseconds=1), base + dt.timedelta(hours=5)]
    rows = [(i, "s", t, "1.1.1.1", f"/p{i}", "pageStream", None, None, None, None) for i, t in enumerate(times)]
    rows.append((9, "s", base, "", "/x", "pageStream", None, None, None, None))
    hits = spark.createDataFrame(rows, "seq long, app_id string, ts timestamp, ip string, page string, "
                                       "data_type string, click_div string, header string, user_agent string, referrer string")
    got = sorted((r.session_start, r.hits, r.entry_page, r.exit_page, r.user_agent) for r in sessions(hits).collect())
    assert got == [(times[0], 2, "/p0", "/p1", ""), (times[2], 1, "/p2", "/p2", ""), (times[3], 1, "/p3", "/p3", "")]
