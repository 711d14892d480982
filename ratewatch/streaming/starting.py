"""Starting streams whose state is keyed values with timers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

#: Keyed values and timers need this state store, which also keeps them off the JVM heap.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def settings(spark: SparkSession, **values) -> Iterator[None]:
    """Session settings (dots written as two underscores) that hold while a stream starts."""
    wanted = {name.replace("__", "."): str(value) for name, value in values.items() if value is not None}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start ``stream`` in update mode on the state store that timers need.

    A new checkpoint splits its state into ``state_partitions`` (by default the session's shuffle
    partitions) and keeps that number for good."""
    writer = stream.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with settings(stream.sparkSession, spark__sql__streaming__stateStore__providerClass=_ROCKSDB,
                  spark__sql__shuffle__partitions=state_partitions):
        return writer.start()
