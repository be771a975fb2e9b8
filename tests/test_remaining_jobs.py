"""Jobs whose result SQL alone cannot state: sketches, maps, the XML-to-report pipeline,
and the watermarked stream."""

import datetime as dt

import duckdb

from hitlens.plans import  traffic
from hitlens.plans import traffic_sql as sql

from .compare import duck


def test_sketch_estimates_within_tolerance(spark, tables_dirs):
    for tables_dir in tables_dirs:
        exact = {(r.app_id, r.grain, r.period_start): r.visitors
                 for r in traffic.period_unique_visitors(spark, tables_dir).collect() if r.grain in ("day", "week", "month")}
        est = {(r.app_id, r.grain, r.period_start): r.visitors_est
               for r in traffic.approx_unique_visitors(spark, tables_dir).collect()}
        assert set(est) == set(exact)
        for k, v in exact.items():
            assert abs(est[k] - v) <= max(3, 0.05 * v), k


def test_wide_report_holds_the_long_report(spark, tables_dirs):
    tables_dir = tables_dirs[0]
    names = {"pages": "page", "browsers": "browser", "systems": "os", "cities": "city"}
    flat = []
    for r in traffic.wide_daily_report(spark, tables_dir).collect():
        for col, metric in names.items():
            for k, n in (getattr(r, col) or {}).items():
                flat.append((r.app_id, r.day, metric, k, n))
    want = sorted(tuple(x) for x in duck(tables_dir).execute(sql.DAILY_REPORT_SQL).fetchall())
    assert sorted(flat) == want
