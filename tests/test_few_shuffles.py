"""Jobs over large tables move their rows no more often than they must."""

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from hitlens.operators import dedup, logs, reports, search, sizing
from hitlens.operators.sessions import sessions, stored_by_hour
from hitlens.sources import store
from hitlens.sources.tables import SCHEMAS

START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _hits(spark, rows):
    """Hits from (seq, site, minute, ip)."""
    return spark.createDataFrame([(seq, site, START + timedelta(minutes=m), ip, f"/{seq}", "pageStream", "", "", "agent", "")
                                  for seq, site, m, ip in rows], SCHEMAS["hits"])


def _exchanges(df):
    return re.findall(r"Exchange \w+\((.*)\)", df._jdf.queryExecution().executedPlan().toString())


def test_shared_visitors_of_sampled_sites(spark):
    hits = spark.range(30_000).select(F.explode(F.array(F.lit("a"), F.lit("b"), F.lit("c"))).alias("app_id"), "id") \
        .where("app_id = 'a' and id < 20000 or app_id = 'b' and id >= 10000 or app_id = 'c' and id < 0 or app_id = 'c' and id = 29999") \
        .select("app_id", F.col("id").cast("string").alias("ip"), F.lit(START.date()).alias("day"))
    got = {(r.app_a, r.app_b): r.shared_est for r in reports.shared_visitors(reports.monthly_visitor_sets(hits, most=4000)).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")} and got["a", "c"] == 0
    assert abs(got["a", "b"] - 10_000) < 900


def test_sessions_move_hits_twice(spark):
    hits = _hits(spark, [(1, "s", 0, "1.1.1.1"), (2, "s", 0, "1.1.1.1"), (3, "s", 30, "1.1.1.1"), (4, "s", 60, "1.1.1.1"),
                         (5, "s", 91, "1.1.1.1"), (6, "s", 119, "1.1.1.1"), (7, "s", 121, "1.1.1.1")])
    found = sessions(stored_by_hour(hits))
    assert len(_exchanges(found)) == 2
    assert [(r.hits, r.entry_page, r.exit_page) for r in found.orderBy("session_start").collect()] == [(3, "/2", "/4"), (3, "/5", "/7")]


def test_words_are_counted_in_one_shuffle(spark):
    posts = spark.createDataFrame([("u", START, "to be or not to be")] * 2, SCHEMAS["posts"])
    counts = search.word_counts(posts)
    assert len(_exchanges(counts)) == 1
    assert {r.word: r.n for r in counts.collect()} == {"to": 2, "be": 2, "or": 1, "not": 1}


def test_periods_are_summed_in_one_shuffle(spark):
    report = spark.createDataFrame([("s", START.date(), "page", "/", 2)], "app_id string, day date, metric string, dim_value string, n long")
    rolled = reports.period_report(report)
    assert len(_exchanges(rolled)) == 1 and "grain" not in _exchanges(rolled)[0]
    assert {r.n for r in rolled.collect()} == {2} and rolled.count() == 4


def test_crowded_millisecond_is_thinned(spark):
    hits = _hits(spark, [(i, "s", 0, "") for i in range(50)] + [(100 + i, "s", 1 + i, "") for i in range(20)])
    thin = dedup.thin_crowds(hits, most=30)
    assert thin.count() == 21 and thin.where("seq = 49").count() == 1


def test_large_hit_tables_are_stored_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    hits = dedup.with_time_keys(_hits(spark, [(i, "s", i // 2, "") for i in range(400)]))
    store.merge_hits(hits, str(tmp_path), store.STORED_HITS_SCHEMA, hits, by_seq=True)
    stored = spark.read.parquet(str(tmp_path))
    assert stored.count() == 200 and stored.where("seq % 2 = 0").count() == 0
    assert len(stored.inputFiles()) > 16
    store.merge_hits(hits.where("seq < 100"), str(tmp_path), store.STORED_HITS_SCHEMA, hits, by_seq=True)
    assert spark.read.parquet(str(tmp_path)).count() == 200


def test_daily_report_moves_each_hit_once(spark):
    """All metrics are counted where a hit's day and site were dealt to, but for crowded sites."""
    hits = _hits(spark, [(i, f"s{i % 3 // 2}", 300 * i, f"1.{i % 2}.{i % 5}.1") for i in range(60)] + [(60, None, 0, "")])
    blocks = spark.createDataFrame([(1, 0, 3, 7), (1, 0, 3, 5), (1, 0, 4, 6), (1, 0, None, 1), (1, 1, 2, None)], "a int, b int, c int, city_id int")
    report = reports.daily_report(hits, blocks)
    moved = [e for e in _exchanges(report) if "app_id" in e]
    assert len(moved) == 1 and "dim_value" not in moved[0]
    got = sorted(map(str, report.collect()))
    assert got == sorted(map(str, reports.daily_report(hits, blocks, most=2).collect()))
    # Dealing hits out needs no second run of what gives them, as Spark's own sampling does.
    assert not any("rangepartitioning" in e for e in re.findall(r"Exchange .*", report._jdf.queryExecution().executedPlan().toString()))
    cities = report.where("metric = 'city'").groupBy("dim_value").agg(F.sum("n").alias("n"))
    assert {r.dim_value: r.n for r in cities.collect()} == {"5": 24, "6": 6}


def test_log_lines_are_cut_once_for_each_field(spark):
    # Lines made up for this test, most of them broken on purpose.
    lines = spark.createDataFrame([(x,) for x in [
        "2025-01-02 10:11 ann view 5s", "2025-1-2 10:11 ann view 7s...", "2025-01-02 10:11 ann view 5s", "2025-13-02 10:11 ann view 5s",
        "May-01-02 10:11 ann view 5s", " 2025-01-02 10:11 ann view 5s", "2025-01-02 10:11 ann view", "2025-01-02 10:11 ann view 99999999999999999999s",
        "2025-01-02 10:11 \u00e4nn view 5s 6s", "2025-01-02 10:11 bo view 0x", "2025-01-02 10:11 bo view 5", "", " ", None]], "value string")
    spent = logs.time_spent_daily(lines)
    assert sorted((r.user_id, str(r.day), r.total) for r in spent.collect()) == [("ann", "2025-01-02", 17), ("bo", "2025-01-02", 0), ("nn", "2025-01-02", 5)]
    conditions = re.findall(r"Filter (.*)", spent._jdf.queryExecution().executedPlan().toString())
    assert conditions and all(c.count("value#") <= 3 for c in conditions)
    cut = lines.select(logs.tokens(F.col("value"))).collect()
    assert [r[0] for r in cut[-4:]] == [["2025", "01", "02", "10", "11", "bo", "view", "5"], [""], [""], None]


def test_daily_report_deals_by_collected_hits(spark):
    """Hits that repeat a site and millisecond count once, though all of them tell where days go."""
    hits = dedup.with_day(_hits(spark, [(i, f"s{i % 3 // 2}", 300 * (i // 6), f"1.0.{i % 5}.1") for i in range(60)] + [(60, None, 0, ""), (61, None, 0, "")]))
    blocks = spark.createDataFrame([(1, 0, 3, 7)], "a int, b int, c int, city_id int")
    stored = dedup.stored_hits(hits)
    want = sorted(map(str, reports.daily_report(stored, blocks).collect()))
    for most in (2, 1000):
        assert want == sorted(map(str, reports.daily_report(stored, blocks, most=most, collected=hits).collect()))
