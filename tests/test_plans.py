"""Plan properties: filters reach the scans, no Python in the core plans."""

from ratewatch.operators import baseline as B
from ratewatch.plans import history, live, serving
from ratewatch.sources import stores

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")  # long filters in full
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.unset("spark.sql.maxMetadataStringLength")


def test_report_plan_has_no_python_and_prunes_history(spark, sf01):
    plan = physical(serving.trend_report(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "LessThanOrEqual(seq," in plan  # the history slice is a scan filter
    assert "LessThanOrEqual(arrived_at," in plan  # deliveries after the report instant are skipped
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_runs_plan_uses_an_equi_join(spark, sf01):
    plan = physical(serving.trend_reports_for_runs(spark, sf01))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_minimum_reaches_the_baseline_scan(spark, sf01, scratch):
    path = f"{scratch}/baseline"
    stores.write_baseline(history.hourly_baseline(spark, sf01), path)
    plan = physical(B.min_support_filter(stores.read_baseline(spark, path), 1000))
    assert "GreaterThanOrEqual(total_comments,1000)" in plan


def test_split_columns_are_pruned(spark, sf01):
    plan = physical(history.split_comment_log(spark, sf01))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<seq:bigint>" in scan


def test_counts_read_only_message_data(spark, sf01):
    plan = physical(live.late_counter_revisions(spark, sf01))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "delivery_log" in line]
    assert scans and all("records:array<struct<kinesis:struct<data:string>>>" in line for line in scans)


def test_a_busy_key_spans_several_message_files(spark, scratch):
    from ratewatch.sources.stores import write_messages

    messages = spark.range(20_000).selectExpr("id as seq", "if(id % 10 = 0, cast(id % 70 as string), 'busy') as partition_key",
                                              "'x' as value")
    write_messages(messages, f"{scratch}/messages", shards=8)
    files = spark.read.json(f"{scratch}/messages").selectExpr("partition_key", "seq", "input_file_name() as file")
    assert files.where("partition_key = 'busy'").select("file").distinct().count() > 3
    spans = files.groupBy("file").agg({"partition_key": "min", "seq": "count"}).collect()
    assert sum(r["count(seq)"] for r in spans) == 20_000


def test_nth_value_over_the_whole_integer_range(spark):
    from ratewatch.operators.ordinal import nth_value

    numbers = [-2**63, -5, 0, 7, 8, 2**62, 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in [None, *numbers]], "v bigint")
    assert [nth_value(df, "v", n, buckets=4) for n in range(9)] == [None, *numbers, None]
