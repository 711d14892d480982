"""Keeping the figures that each micro-batch of a stream reports.

A running query shows the figures of its latest micro-batches only. The listener here stores those of
every one, each as a small file, so they outlast the query and a long run can be added up.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

from ratewatch.session import path_exists


class BatchFigures(StreamingQueryListener):
    """Stores the observed figures of all queries of a session under ``folder`` while in use::

        with BatchFigures(spark, folder) as figures:
            figures.wait_for(run_until_done(start_stream()))
        read_figures(spark, folder)

    The first report of a micro-batch stays: one that is repeated may find its work already done."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.ended: dict[str, threading.Event] = {}

    def __enter__(self) -> BatchFigures:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        self.spark.streams.removeListener(self)

    def _end_of(self, run: str) -> threading.Event:
        return self.ended.setdefault(run, threading.Event())

    def wait_for(self, query: StreamingQuery, seconds: float = 60) -> None:
        """Waits until the figures of all micro-batches of a finished query are stored."""
        if not self._end_of(str(query.runId)).wait(seconds):
            raise TimeoutError(f"no word of the end of query {query.runId} in {seconds} seconds")

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = json.loads(event.progress.json)
        for name, figures in (progress.get("observedMetrics") or {}).items():
            row = {"query": progress["id"], "batch_id": progress["batchId"], "name": name, "figures": figures}
            self._store(f"{self.folder}/{progress['id']}-{progress['batchId']}-{name}.json", json.dumps(row))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:  # comes after all progress of the query
        self._end_of(str(event.runId)).set()

    def _store(self, path: str, text: str) -> None:
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(target):
            out = files.create(target)
            out.write(text.encode())
            out.close()


def read_figures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per query, micro-batch and name, with the ``figures`` as a map."""
    schema = "query string, batch_id bigint, name string, figures map<string, bigint>"
    return spark.read.schema(schema).json(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)
