"""Edge cases on small rows built here, one or more per documented behaviour."""

import datetime as dt

from pyspark.sql import functions as F

from hitlens.functions import referrer, timekeys
from hitlens.operators import dedup, keyed, logs, reports, social

HIT_COLS = ("seq long, app_id string, ts timestamp, ip string, page string, data_type string, "
            "click_div string, header string, user_agent string, referrer string")


def _ts(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def _hits(spark, rows):
    full = [(r + (None,) * 10)[:10] for r in rows]
    return spark.createDataFrame(full, HIT_COLS)


def _chunks(spark, *bodies):
    return spark.createDataFrame([(i, f"f{i}", b) for i, b in enumerate(bodies)],
                                 "chunk_id long, file_name string, body string")


def test_latest_seq_wins_within_a_site_and_millisecond(spark):
    hits = _hits(spark, [(1, "s", _ts(5), None, "/a"), (2, "s", _ts(5), None, "/b"), (3, "t", _ts(5), None, "/a")])
    got = sorted((r.app_id, r.page) for r in dedup.stored_hits(hits).collect())
    assert got == [("s", "/b"), ("t", "/a")]


def test_bucket_offset_and_legacy_day(spark):
    df = spark.createDataFrame([(_ts(599_999),), (_ts(600_000),)], "ts timestamp")
    got = [tuple(r) for r in df.select(timekeys.bucket(F.col("ts")), timekeys.offset_ms(F.col("ts"))).collect()]
    assert got == [(0, 599_999), (1, 0)]
    days = spark.createDataFrame([(dt.date(2013, 1, 5),), (dt.date(2013, 11, 1),), (dt.date(2013, 12, 25),)], "d date")
    assert [r[0] for r in days.select(timekeys.legacy_day(F.col("d"))).collect()] == ["20130005", "201301001", "2013011025"]


def test_days_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(_ts(86_400_000 - 1),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        assert df.select(timekeys.utc_day(F.col("ts"))).first()[0] == dt.date(1970, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36", "Chrome", "Windows"),
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36 Edg/120.0", "Edge", "Windows"),
    ("Mozilla/5.0 (X11; Linux x86_64) Gecko/20100101 Firefox/121.0", "Firefox", "Linux"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 17_0 like Mac OS X) Safari/604.1", "Safari", "iOS"),
    ("Mozilla/5.0 (Linux; Android 14) Chrome/120.0 Mobile Safari/537.36", "Chrome", "Android"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15) Chrome/120.0 Safari/537.36 OPR/106.0", "Opera", "Mac OS X"),
    ("Mozilla/4.0 (compatible; MSIE 8.0; Windows NT 6.1)", "Internet Explorer", "Windows"),
    ("ExampleBot/1.0", "Bot", "Unknown"),
    ("", "Unknown", "Unknown"),
    (None, "Unknown", "Unknown"),
]


def test_referrer_hosts_and_networks(spark):
    refs = ["", None, "https://m.friendbook.example/story?id=1&x=2", "https://chl.example/abc",
            "https://WWW.Example.com:8443/a", "http://search.example.org/?q=a b",
            "https://friendbook.example.net/", "not a url", "https://user:pw@notfriendbook.example/x"]
    df = spark.createDataFrame([(r,) for r in refs], "r string")
    host = referrer.referrer_host(F.col("r"))
    got = [tuple(x) for x in df.select(host, referrer.social_network(host)).collect()]
    assert got == [("(direct)", None), ("(direct)", None), ("m.friendbook.example", "Friendbook"),
                   ("chl.example", "Chirpline"), ("www.example.com", None), ("search.example.org", None),
                   ("friendbook.example.net", None), ("(invalid)", None), ("notfriendbook.example", None)]


def test_activity_durations_drop_last_character(spark):
    lines = [f"2024-01-02 18:00 ann view {d}" for d in ["12s", "3m", "120", "xs", "12ms"]]
    lines += ["2024-01-02 18:00 ann view", "", "\t2024-01-02 18:00 ann view 5s", "2024-01-02 18:00 ann view 9s..."]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    assert sorted(tuple(r) for r in logs.time_spent(df).collect()) == [("ann", 36)]
    assert sorted(tuple(r) for r in logs.parse_activity(df).collect()) == \
        sorted([("ann", 12), ("ann", 3), ("ann", 12), ("ann", 9)])


def test_leading_separator_shifts_tokens(spark):
    # A leading separator yields an empty first token, so every field moves one place.
    df = spark.createDataFrame([(" 2024-01-02 18:00 ann view 50s",), (" 01 02 03 04 ann view 7s",)], "value string")
    assert [tuple(r) for r in logs.parse_activity(df).collect()] == [("ann", 7)]


def test_weak_passwords_measure_bytes(spark):
    users = spark.createDataFrame([("u1", "abc"), ("u2", "abcd"), ("u3", "éé"), ("u4", ""), ("u5", None)],
                                  "user_id string, password string").withColumn("name", F.lit("n")).withColumn("email", F.lit("e"))
    got = sorted(r.user_id for r in social.weak_passwords(users).collect())
    assert got == ["u1", "u4", "u5"]
    assert social.weak_passwords(users).columns == ["user_id", "name", "email"]


def test_scan_range_is_binary_and_end_exclusive(spark):
    df = spark.createDataFrame([("123400", "x"), ("1235", "x"), ("123699", "x"), ("123700", "x"), ("K", "x"),
                                ("123500", None)], "k string, v string")
    got = sorted(r.k for r in keyed.scan_range(df, "k", "123400", "123700", ["v"]).collect())
    assert got == ["123400", "1235", "123699"]


def test_lookup_answers_every_request(spark):
    table = spark.createDataFrame([("row1", "a"), ("row2", "b")], "k string, v string")
    asked = spark.createDataFrame([("row1",), ("row2",), ("row2",), ("nope",)], "k string")
    got = sorted(tuple(r) for r in social.lookup(table, asked, "k", ["v"]).collect())
    assert got == [("nope", False, None), ("row1", True, "a"), ("row2", True, "b"), ("row2", True, "b")]


def test_upsert_keeps_unsupplied_columns(spark):
    base = spark.createDataFrame([("r", "a", "b")], "k string, col1 string, col2 string")
    puts = spark.createDataFrame([("r", 1, "c", None), ("new", 2, None, "z")], "k string, seq long, col1 string, col2 string")
    got = sorted(tuple(r) for r in keyed.upsert(base, puts, "k", ["col1", "col2"]).collect())
    assert got == [("new", None, "z"), ("r", "c", "b")]


def test_increments_read_missing_counter_as_zero(spark):
    users = spark.createDataFrame([("u", None, None, None, None, None)],
                                  "user_id string, name string, email string, password string, post_count long, tagged boolean")
    posts = spark.createDataFrame([("u", _ts(1), "x"), ("u", _ts(2), "y"), ("u", _ts(2), "y"), ("v", _ts(1), "z")],
                                  "user_id string, ts timestamp, text string")
    got = sorted((r.user_id, r.post_count) for r in social.apply_increments(users, posts).collect())
    assert got == [("u", 2), ("v", 1)]


def test_tagging_creates_sparse_rows_and_never_clears(spark):
    users = spark.createDataFrame([("a", None, None, None, 1, True)],
                                  "user_id string, name string, email string, password string, post_count long, tagged boolean")
    posts = spark.createDataFrame([("ghost", _ts(1), "Saw HAMLET"), ("ghost", _ts(2), "a hamlet by the sea"),
                                   ("a", _ts(3), None)], "user_id string, ts timestamp, text string")
    got = {r.user_id: (r.tagged, r.matching_posts, r.name) for r in social.tag_authors(users, posts, "hamlet").collect()}
    assert got == {"a": (True, 0, None), "ghost": (True, 2, None)}


def test_keyword_counts_skip_null_and_empty(spark):
    posts = spark.createDataFrame([(None,), ("",), ("SHAKESPEARE!",), ("other",), (" ",)], "text string")
    assert tuple(social.count_keyword_posts(posts, "shakespeare").first()) == (3, 1)


def test_page_counts_are_exact_strings_and_count_clicks(spark):
    hits = _hits(spark, [(1, "s", _ts(1), None, "/a", "pageStream"), (2, "s", _ts(2), None, "/a", "clickStream"),
                         (3, "s", _ts(3), None, "/A", "pageStream"), (4, "s", _ts(4), None, "/a ", "pageStream")])
    got = sorted((r.page, r.n) for r in reports.page_hits(hits).collect())
    assert got == [("/A", 1), ("/a", 2), ("/a ", 1)]


def test_visitors_recounted_per_period(spark):
    hits = _hits(spark, [(1, "s", dt.datetime(2013, 1, 1, 10), "9.9.9.9"), (2, "s", dt.datetime(2013, 1, 2, 10), "9.9.9.9"),
                         (3, "s", dt.datetime(2013, 1, 2, 11), ""), (4, "s", dt.datetime(2013, 1, 3, 11), None)])
    got = {(r.grain, str(r.period_start)): r.visitors for r in reports.period_unique_visitors(hits).collect()}
    assert got[("day", "2013-01-01")] == 1 and got[("day", "2013-01-02")] == 1 and got[("day", "2013-01-03")] == 0
    assert got[("week", "2012-12-31")] == 1


def test_all_time_totals_add_counts(spark):
    report = spark.createDataFrame([("s", dt.date(2013, 1, 1), "browser", "Chrome", 3),
                                    ("s", dt.date(2013, 1, 2), "browser", "Chrome", 4)],
                                   "app_id string, day date, metric string, dim_value string, n long")
    assert [tuple(r) for r in reports.all_time_totals(report).collect()] == [("s", "Chrome", 7)]


def test_period_starts(spark):
    df = spark.createDataFrame([(dt.date(2013, 1, 5),), (dt.date(2013, 6, 30),), (dt.date(2013, 7, 1),),
                                (dt.date(2025, 1, 1),)], "d date")
    got = [tuple(str(x) for x in r) for r in df.select(
        timekeys.period_start(F.col("d"), "week"), timekeys.period_start(F.col("d"), "half_year"),
        timekeys.period_start(F.col("d"), "quarter")).collect()]
    assert got == [("2012-12-31", "2013-01-01", "2013-01-01"), ("2013-06-24", "2013-01-01", "2013-04-01"),
                   ("2013-07-01", "2013-07-01", "2013-07-01"), ("2024-12-30", "2025-01-01", "2025-01-01")]


def test_split_page_views_and_clicks_partition_hits(spark):
    hits = _hits(spark, [(1, "s", _ts(1), None, "/", "pageStream"), (2, "s", _ts(2), None, "/", "clickStream"),
                         (3, "s", _ts(3), None, "/", ""), (4, "s", _ts(4), None, "/", "PageStream"),
                         (5, "s", _ts(5), None, "/", None)])
    assert reports.split_page_views(hits).count() == 1
    assert reports.split_clicks(hits).count() == 4


def test_generic_increments(spark):
    base = spark.createDataFrame([("a", None, "x"), ("b", 5, "y")], "k string, cnt long, other string")
    deltas = spark.createDataFrame([("a",), ("a",), ("c",)], "k string")
    got = sorted(tuple(r) for r in keyed.apply_increments(base, deltas, "k", "cnt").collect())
    assert got == [("a", 2, "x"), ("b", 5, "y"), ("c", 1, None)]


def test_day_in_another_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 20, 0),)], "ts timestamp")
    got = df.select(timekeys.local_day(F.col("ts"), "Asia/Kathmandu"), timekeys.local_day(F.col("ts"))).first()
    assert tuple(got) == (dt.date(2025, 1, 2), dt.date(2025, 1, 1))
