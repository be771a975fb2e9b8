"""Jobs that write to a named place twice: touched days are replaced, others stay."""

from pyspark.sql import functions as F

from hitlens.operators import reports
from hitlens.plans import traffic
from hitlens.sources import store

RECORD = ("<webCollectionDTO><appId>{}</appId><timeCollected>{}</timeCollected><page>{}</page>"
          "<requestedFromIp>{}</requestedFromIp></webCollectionDTO>")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _chunks(spark, *records):
    return spark.createDataFrame([(i, RECORD.format(*r)) for i, r in enumerate(records)], "chunk_id long, body string")


def test_report_job_runs_twice_on_one_path(spark, tables_dirs, tmp_path):
    first = _rows(traffic.daily_report(spark, tables_dirs[0], str(tmp_path)))
    assert _rows(traffic.daily_report(spark, tables_dirs[0], str(tmp_path))) == first
    totals = traffic.all_time_browser_totals(spark, "no such folder", f"{tmp_path}/daily_report")
    assert totals.agg(F.sum("n")).first()[0] == sum(r[4] for r in first if r[2] == "browser")


def test_text_output_of_an_earlier_run_is_gone(spark, tables_dirs, tmp_path):
    from hitlens.plans import logs
    for tables_dir in tables_dirs:
        got = logs.time_spent_tsv(spark, tables_dir, str(tmp_path)).count()
        assert got == logs.time_spent(spark, tables_dir).count()


def _batches(spark):
    """Made-up batches of one day: the second replaces one hit and adds one, each has a reject."""
    return [_chunks(spark, (1, 5, "/a", "1.2.3.4"), (1, 6, "/b", ""), (1, "x", "/r", "")),
            _chunks(spark, (1, 6, "/c", ""), (2, 7, "/d", ""), (1, "y", "/r", ""))]


def _hits_table(spark, folder, *rows):
    table = spark.createDataFrame(rows, "seq long, app_id string, ms long, ip string, page string").withColumn("ts", F.timestamp_millis("ms"))
    for name in ("data_type", "click_div", "header", "user_agent", "referrer"):
        table = table.withColumn(name, F.lit(""))
    table.drop("ms").write.parquet(f"{folder}/hits.parquet")
    spark.createDataFrame([(1, 2, 3, 7)], "a int, b int, c int, city_id int").write.parquet(f"{folder}/ip_blocks.parquet")


def test_jobs_over_hits_run_again_with_other_hits(spark, tmp_path):
    """Made-up hits of one day: the second table has no city, and a newer and an older copy."""
    _hits_table(spark, f"{tmp_path}/one", (1, "1", 5, "1.2.3.4", "/a"), (9, "1", 6, "", "/b"))
    _hits_table(spark, f"{tmp_path}/two", (2, "1", 5, "", "/c"), (3, "1", 6, "", "/d"), (4, "2", 7, "", "/e"))
    for tables in ("one", "two"):
        stored = traffic.load_hits(spark, f"{tmp_path}/{tables}", f"{tmp_path}/lake")
        report = traffic.daily_report(spark, f"{tmp_path}/{tables}", f"{tmp_path}/reports")
    assert _rows(stored.select("app_id", "page")) == [("1", "/b"), ("1", "/c"), ("2", "/e")]
    assert _rows(report) == _rows(traffic.daily_report(spark, f"{tmp_path}/two"))


def test_rollups_of_a_stored_report_read_no_hits(spark, tables_dirs, tmp_path):
    tables_dir = tables_dirs[0]
    stored = traffic.daily_report(spark, tables_dir, str(tmp_path))
    for job, operator in ((traffic.period_report, reports.period_report), (traffic.wide_daily_report, reports.wide_report)):
        assert job(spark, "no such folder", f"{tmp_path}/daily_report").count() == operator(stored).count() > 0
