"""Headered CSV folders that survive a round trip: quoted newlines (LF and CRLF), quotes,
backslashes, padding, non-ASCII text and very long fields come back unchanged; only an empty
string may come back as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "inferSchema": "false",
}


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV folder, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headered CSV folder; columns are text and named by the header unless a schema
    is given (then the header names must match it)."""
    reader = spark.read.options(**_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)
