"""Builders of small delivery tables for tests."""

import base64
import datetime as dt
import json

from ratewatch import schemas

UTC = dt.timezone.utc


def b64(obj) -> str:
    """Base64 of the JSON text of ``obj`` (or of ``obj`` itself when it is bytes or text)."""
    if isinstance(obj, bytes):
        raw = obj
    elif isinstance(obj, str):
        raw = obj.encode("utf-8")
    else:
        raw = json.dumps(obj).encode("utf-8")
    return base64.b64encode(raw).decode("ascii")


def at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, tz=UTC)


def delivery(delivery_id, arrived_s, datas, shard="shard-0", seq_start=0):
    records = [
        {"kinesis": {"data": d, "partition_key": "k", "sequence_number": str(seq_start + i)}, "event_source": "test"}
        for i, d in enumerate(datas)
    ]
    return (delivery_id, shard, at(arrived_s), records)


def deliveries_df(spark, rows):
    return spark.createDataFrame(rows, schemas.DELIVERY_LOG)
