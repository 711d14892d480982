"""Input tables, read with declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch import schemas
from ratewatch.session import is_directory, table_path

SCHEMAS = {
    "comment_log": schemas.COMMENT_LOG,
    "delivery_log": schemas.DELIVERY_LOG,
    "upload_files": schemas.UPLOAD_FILES,
    "report_runs": schemas.REPORT_RUNS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name`` under ``data_dir``.

    A table stored as a folder (``<name>.parquet/part-*``) is watched as that folder; a table
    stored as one file is watched through its parent folder with a glob filter on its name.
    Either way, new files become new micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_folder_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of every parquet file in ``folder`` with the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
