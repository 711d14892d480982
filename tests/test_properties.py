"""Property tests: Spark's number reading and split agree with the plain-Python rules on
generated inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratewatch.functions import numbers as N
from ratewatch.operators.ordinal import nth_value
from tests import reference as ref

PIECES = st.sampled_from(["0", "1", "7", "9", "12", "00", ".", "-", "+", "e", "E", "e+", "e-", " ", "\t", " ",
                          "inf", "Infinity", "nan", "_", "x", "999", "1e999", "9223372036854775807", "3.9"])
TEXTS = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join))


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_number_reading_matches_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.n, r.inf, r.h) for r in df.select(
        "i", N.lenient_int(F.col("t")).alias("n"), N.is_infinite_text(F.col("t")).alias("inf"),
        N.history_time(F.col("t")).alias("h")).collect()}
    for i, t in enumerate(texts):
        value, infinite = ref.lenient(t)
        assert got[i] == (value, infinite and t not in (None, ""), ref.history_time(t)), repr(t)


@settings(max_examples=10, deadline=None)
@given(st.sets(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=300), st.data())
def test_selection_matches_sorting(spark, values, data):
    ordered = sorted(values)
    n = data.draw(st.integers(min_value=1, max_value=len(ordered)))
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    assert nth_value(df, "v", n, buckets=8) == ordered[n - 1]
