"""Column functions on small rows built here, including odd ones."""

import pytest
from pyspark.sql import functions as F

from ratewatch.functions import numbers as N
from ratewatch.functions import scoring as S
from ratewatch.functions import text as T
from ratewatch.functions.timefmt import epoch_seconds_floor, instant, iso_stamp, utc_label
from ratewatch.functions.windows import window_floor


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")


LENIENT = [
    (None, 0, False), ("", 0, False), ("12.7", 12, False), ("-3.9", -3, False), ("1e3", 1000, False),
    (" 7 ", 7, False), ("abc", None, False), ("nan", None, False), (" ", None, False),
    ("inf", None, True), ("-Infinity", None, True), ("1e999", None, True), ("INF", None, True),
    ("1_000", None, False), ("1e30", None, False), ("12abc", None, False),
    ("9223372036854775807", 9223372036854775807, False), ("1678000000.0", 1678000000, False),
    ("1.678e+09", 1678000000, False), (" \t42 ", 42, False), ("+5", 5, False), (".5", 0, False),
]


def test_lenient_int_vectors(spark):
    df = _one_col(spark, [v for v, _, _ in LENIENT])
    got = {r.i: (r.n, r.inf) for r in df.select("i", N.lenient_int(F.col("v")).alias("n"), N.is_infinite_text(F.col("v")).alias("inf")).collect()}
    for i, (raw, value, infinite) in enumerate(LENIENT):
        assert got[i] == (value, infinite), raw


def test_history_time_treats_empty_as_null(spark):
    df = _one_col(spark, [None, "", " ", "100", "1e3", "inf"])
    got = [r.t for r in df.orderBy("i").select(N.history_time(F.col("v")).alias("t")).collect()]
    assert got == [None, None, None, 100, 1000, None]


def test_parse_outcomes(spark):
    df = _one_col(spark, [None, "", "7", "abc", "-inf", "1e30"])
    got = [r.o for r in df.orderBy("i").select(N.parse_outcome(F.col("v")).alias("o")).collect()]
    assert got == ["missing", "missing", "number", "unreadable", "infinite", "unreadable"]


def test_text_defaults(spark):
    rows = [(None, None, None), ("", "", "x"), ("\t news ", " a ", "b"), ("   ", "[deleted]", ""),
            ("\x1c key \x1f", "u", "c"), ("x" * 300, "v", "😀" * 501)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, subreddit string, author string, body string")
    got = df.orderBy("i").select(
        T.default_key(F.col("subreddit")).alias("k"), T.default_author(F.col("author")).alias("a"),
        T.default_body(F.col("body")).alias("b"), T.partition_key(T.default_key(F.col("subreddit"))).alias("p"),
        T.body_truncate(T.default_body(F.col("body"))).alias("t"),
    ).collect()
    assert [r.k for r in got] == ["unknown", "unknown", "news", "", "key", "x" * 300]
    assert [r.a for r in got] == ["unknown", "unknown", " a ", "[deleted]", "u", "v"]
    assert got[0].b == "" and got[1].b == "x"
    assert got[3].p == "default" and len(got[5].p) == 256 and got[2].p == "news"
    assert got[5].t == "😀" * 500


def test_window_floor(spark):
    df = _one_col(spark, [600.0, 899.0, 899.9, 900.0, -1.0, 1e30, -300.0, -300.5], "double")
    got = [r.w for r in df.orderBy("i").select(window_floor(F.col("v"), 300).alias("w")).collect()]
    assert got == [600, 600, 600, 900, -300, None, -300, -600]


def test_scoring_vectors(spark):
    rows = [("rising", 4, 21.6), ("boundary", 4, 24.0), ("busy", 72, 5267.0), ("zero", 3, 0.0), ("null", 3, None),
            ("nan", 3, float("nan"))]
    df = spark.createDataFrame(rows, "k string, c bigint, b double")
    cur = S.hourly_extrapolation(F.col("c"), 300)
    out = df.select("k", cur.alias("cur"), S.activity_ratio(cur, F.col("b")).alias("ratio")).withColumn(
        "status", S.trend_status(F.col("ratio"), 2.0)
    )
    got = {r.k: r for r in out.collect()}
    assert got["rising"].cur == 48.0 and got["rising"].status == "TRENDING"
    assert abs(got["rising"].ratio - 48 / 21.6) < 1e-12
    assert got["boundary"].ratio == 2.0 and got["boundary"].status == "TRENDING"
    assert got["busy"].status == "NORMAL" and abs(got["busy"].ratio - 864 / 5267.0) < 1e-12
    for k in ("zero", "null", "nan"):
        assert got[k].ratio == 0.0 and got[k].status == "NORMAL"


def test_hourly_rate_always_adds_epsilon(spark):
    df = spark.createDataFrame([(3, 0, 7200), (1, 100, 100), (2, None, None)], "t bigint, e bigint, l bigint")
    hours, avg = S.hourly_rate(F.col("t"), F.col("e"), F.col("l"))
    got = df.select(hours.alias("h"), avg.alias("a")).collect()
    assert got[0].h == 2.0 and got[0].a == 3 / 2.0001
    assert got[1].h == 0.0 and got[1].a == 10000.0
    assert got[2].h is None and got[2].a is None


@pytest.mark.parametrize("n,level", [(0, "green"), (4, "green"), (5, "yellow"), (9, "yellow"), (10, "red"), (25, "red")])
def test_trend_level_bands(spark, n, level):
    df = spark.createDataFrame([(n,)], "c bigint")
    assert df.select(S.trend_level(F.col("c")).alias("l")).first().l == level


def test_stamps(spark):
    df = spark.range(1).select(
        iso_stamp(instant(1704067200.123456)).alias("a"), iso_stamp(instant(1704067200)).alias("b"),
        utc_label(instant(1704067200.9)).alias("c"), epoch_seconds_floor(instant(-0.5)).alias("d"),
    ).first()
    assert df.a == "2024-01-01T00:00:00.123456+00:00"
    assert df.b == "2024-01-01T00:00:00+00:00"
    assert df.c == "2024-01-01 00:00:00 UTC"
    assert df.d == -1
