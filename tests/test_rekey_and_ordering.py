"""Log rewriting and distributed row numbering."""

from pyspark.sql import functions as F

from hitlens.operators import logs
from hitlens.operators.ordering import number_rows
from hitlens.plans.logs import PLACEHOLDER_SITE, TEST_SITES

# Request lines made up for the test.
LINES = [
    "111111222222\t7\t10.0.0.1\tGET /a?site=111111222222&from=10.0.0.1\t200\t5",
    "111111222222\t7\t10.0.0.1\tGET /a?site=111111222222&from=10.0.0.1\t200\t5",
    "999\t8\t10.0.0.2\tGET /b\t200\t5",
    "111111222222\t9",
    "x111111222222\t9\t\tGET /c\t404\t0",
]


def test_rekey_rewrites_only_marked_lines(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "value string")
    out = [r.value for r in logs.rekey_lines(df, PLACEHOLDER_SITE, TEST_SITES).collect()]
    again = [r.value for r in logs.rekey_lines(df, PLACEHOLDER_SITE, TEST_SITES).collect()]
    assert sorted(out) == sorted(again) and len(out) == 3
    assert out[0] == out[1]
    for line in out:
        assert PLACEHOLDER_SITE not in line and not line.startswith("\t")
        fields = line.split("\t")
        assert fields[0].lstrip("x") in TEST_SITES
    first = out[0].split("\t")
    assert "10.0.0.1" not in out[0] and first[2].count(".") == 3 and first[2] in first[3]
    assert out[2].split("\t")[2] == ""


def test_numbering_is_gap_free_and_independent_of_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 7 % 5000).alias("v"))
    for parts in (1, 7, 29):
        got = number_rows(df.repartition(parts), [F.col("v").desc()], ["g"]).collect()
        by_group = {}
        for r in got:
            by_group.setdefault(r.g, []).append((r.position, r.v))
        for rows in by_group.values():
            rows.sort()
            assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
            assert [v for _, v in rows] == sorted((v for _, v in rows), reverse=True)


def test_rekey_job_rewrites_every_marked_line(spark, tables_dirs):
    from hitlens.plans.logs import rekey_access_log
    from hitlens.sources.tables import read_table
    for tables_dir in tables_dirs:
        lines = [r.value for r in read_table(spark, tables_dir, "access_log").collect() if r.value]
        out = [r.value for r in rekey_access_log(spark, tables_dir).collect()]
        assert len(out) == sum(PLACEHOLDER_SITE in x and x.count("\t") >= 2 for x in lines)
        assert not any(PLACEHOLDER_SITE in x for x in out)
