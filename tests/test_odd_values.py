"""One odd value must not stop a job or change the rows beside it. All rows are made up."""

import base64
import datetime
import json

from pyspark.sql import functions as F

from ratewatch import schemas
from ratewatch.functions.numbers import parse_integer_text
from ratewatch.functions.scoring import hourly_rate
from ratewatch.functions.windows import window_floor

T0 = 1_707_091_200  # start of a five-minute window


def _delivery(number, epochs, late_s=5, key="news", bad=0):
    data = [json.dumps({"subreddit": key, "ingested_epoch": e}).encode() for e in epochs] + [b"[1]"] * bad
    at = datetime.datetime.fromtimestamp(T0 + late_s, datetime.UTC)
    records = [{"kinesis": {"data": base64.b64encode(d).decode(), "partition_key": key, "sequence_number": f"{number}-{i}"},
                "event_source": "test"} for i, d in enumerate(data)]
    return {"delivery_id": number, "shard_id": "s", "arrived_at": at, "records": records}


def _stream(spark, folder, files):
    for rows in files:
        spark.createDataFrame(rows, schemas.DELIVERY_LOG).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schemas.DELIVERY_LOG).option("maxFilesPerTrigger", 1).parquet(folder)


def test_numbers_at_the_edge(spark):
    texts = ["-9223372036854775809", "-9223372036854775808", "9223372036854775807", "9223372036854775808", "7"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_integer_text(F.col("t"))).collect()
    assert [r[0] for r in got] == [None, -(2**63), 2**63 - 1, None, 7]


def test_wide_span_and_large_epoch(spark):
    row = spark.range(1).select(
        hourly_rate(F.lit(2), F.lit(-5), F.lit(2**63 - 1))[0].alias("hours"),
        window_floor(F.lit(1_700_000_000_000_000_123), 300).alias("large"), window_floor(F.lit(-1.5), 300).alias("low")).first()
    assert row.hours > 2.5e15 and row.large == 1_700_000_000_000_000_123 // 300 * 300 and row.low == -300
