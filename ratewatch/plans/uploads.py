"""Upload jobs: parse raw CSV files, quarantine unusable rows, fold uploads into the baseline."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch import defaults
from ratewatch.functions import numbers as N
from ratewatch.operators import baseline as B
from ratewatch.plans.common import configure, log, stored_baseline
from ratewatch.operators.ordinal import running_total
from ratewatch.session import finished_writes, new_workspace
from ratewatch.sources import stores
from ratewatch.sources.csv_ranges import read_csv_files
from ratewatch.sources.csv_text import parse_csv_contents, parse_csv_files
from ratewatch.sources.tables import read_table, read_table_stream
from ratewatch.streaming.counting import read_counters
from ratewatch.streaming.figures import BatchFigures, read_figures
from ratewatch.streaming.published import count_published, publish_files
from ratewatch.streaming.sinks import run_until_done

FIELD_COUNT = "field_count"
NO_ID = "no_id"
BAD_NUMBER = "bad_number"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "upload_files")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded file parsed into text rows matched to header names."""
    return parse_csv_contents(_files(spark, data_dir))


def typed_uploads(files: DataFrame) -> DataFrame:
    """Parsed records with lenient numbers and a quarantine reason (null when usable)."""
    r = parse_csv_files(files)
    reason = (
        F.when(F.col("n_fields") != F.col("header_fields"), F.lit(FIELD_COUNT))
        .when(F.col("id").isNull(), F.lit(NO_ID))
        .when(N.is_infinite_text(F.col("created_utc")) | N.is_infinite_text(F.col("score")), F.lit(BAD_NUMBER))
    )
    return r.select(
        "file_id", "record_no", "id", "subreddit", "body",
        N.lenient_int(F.col("created_utc")).alias("created_utc_num"),
        N.lenient_int(F.col("score")).alias("score_num"),
        reason.alias("quarantine"),
        F.col("created_utc").alias("_created_text"),
    )


def read_uploaded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every uploaded file; usable rows are written as a table and quarantined rows
    apart with their reason. Returns all rows with ``quarantine``."""
    typed = typed_uploads(_files(spark, data_dir)).drop("_created_text")
    out = new_workspace(spark, "uploads")
    # One parse, two tables: state=usable holds the usable rows, state=quarantined the rest.
    state = F.when(F.col("quarantine").isNull(), F.lit("usable")).otherwise(F.lit("quarantined"))
    typed.withColumn("state", state).write.mode("overwrite").partitionBy("state").parquet(f"{out}/uploads")
    return spark.read.schema(typed.schema).parquet(f"{out}/uploads").select(*typed.columns)


def count_uploads_live(spark: SparkSession, data_dir: str, window_s: int = defaults.WINDOW_S,
                       ttl_s: int = defaults.TTL_S) -> DataFrame:
    """Publish the records of every uploaded file as messages, and count those per key and window in
    a second stream. Logs how many were sent, skipped and counted."""
    configure(spark)
    ws = new_workspace(spark, "published")
    files = read_table_stream(spark, data_dir, "upload_files")
    with BatchFigures(spark, f"{ws}/figures") as figures:
        figures.wait_for(run_until_done(publish_files(files, f"{ws}/messages", f"{ws}/publisher")))
        counting = count_published(spark, f"{ws}/messages", f"{ws}/counters", f"{ws}/consumer", window_s, ttl_s)
        figures.wait_for(run_until_done(counting))
    totals = read_figures(spark, f"{ws}/figures").select(F.explode("figures").alias("name", "n")).groupBy("name").sum("n")
    log.info("uploads: %s", ", ".join(f"{name}={n}" for name, n in sorted(totals.collect())))
    return read_counters(spark, f"{ws}/counters")


def merge_uploads(spark: SparkSession, workspace: str, uploads: DataFrame) -> DataFrame:
    """Fold usable uploaded rows into the newest baseline of ``workspace`` (at first its table
    ``baseline``); returns the new one.

    Each merge writes a new baseline, then the list of its files. Only that list makes the merge
    count, so one that fails halfway changes nothing and can run again. Files already merged
    aren't parsed. Run one merge at a time."""
    merges = sorted(finished_writes(spark, f"{workspace}/merged_files"), key=lambda name: int(name.split("_")[0]))
    path = f"{workspace}/baselines/{merges[-1]}" if merges else f"{workspace}/baseline"
    current = stores.read_baseline(spark, path)
    if merges:
        merged_ids = spark.read.schema("file_id bigint").parquet(*[f"{workspace}/merged_files/{name}" for name in merges])
        uploads = uploads.join(merged_ids, "file_id", "left_anti")
    if uploads.select("file_id").isEmpty():
        return current
    usable = typed_uploads(uploads).where(F.col("quarantine").isNull() & F.col("subreddit").isNotNull()).select(
        "subreddit", N.history_time(F.col("_created_text")).alias("created_ts")
    )
    name = f"{len(merges) + 1}_{uuid.uuid4().hex[:12]}"
    stores.write_baseline(B.merge_stats(current, usable), f"{workspace}/baselines/{name}")
    uploads.select("file_id").write.parquet(f"{workspace}/merged_files/{name}")
    return stores.read_baseline(spark, f"{workspace}/baselines/{name}")


def merge_uploads_into_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored baseline, then fold every uploaded file into it (twice: the second
    merge finds all files in the ledger and changes nothing)."""
    ws = new_workspace(spark, "upload-merge")
    stored_baseline(spark, data_dir, ws)
    files = _files(spark, data_dir)
    merge_uploads(spark, ws, files)
    result = merge_uploads(spark, ws, files)
    log.info("upload merge: baseline now has %d keys", result.count())
    return result


def load_csv_export(spark: SparkSession, path: str, ratio: float = defaults.SPLIT_RATIO) -> DataFrame:
    """Load a comment export from the CSV file or folder ``path``.

    Files follow one another by the number in their name, and ``seq`` counts their records from 1
    without gaps, the same on every load. The first ``ratio`` of them are history, from which the
    hourly baseline is built and stored. An export without records is an error."""
    configure(spark)
    out = new_workspace(spark, "export")
    read_csv_files(spark, path, out).write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    ends = running_total(records.groupBy("file_id").agg(F.max("record_no").alias("n")), [], ["file_id"], "n", "end")
    total = ends.agg(F.max("end")).first()[0]
    if not total:
        raise ValueError(f"no records in the CSV files under {path}")
    seq = F.col("end") - F.col("n") + F.col("record_no")
    history = F.col("seq") <= F.lit(math.floor(total * ratio))
    records.join(ends, "file_id").select(
        seq.alias("seq"), "file_id", "id", "subreddit", "body", "created_utc", "score", "author"
    ).withColumn("slice", F.when(history, "history").otherwise("live")).write.parquet(f"{out}/comments")
    loaded = spark.read.parquet(f"{out}/comments")
    stores.write_baseline(B.hourly_baseline(B.history_project(loaded.where("slice = 'history'"))), f"{out}/baseline")
    log.info("export: %d comments loaded into %s", total, out)
    return loaded
