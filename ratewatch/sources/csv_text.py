"""Parsing raw CSV contents, held in a binary column or in files.

Contents in a column are parsed in one task each. Files in storage are parsed in ranges: see
``ratewatch.sources.csv_ranges``. Both use the standard library's CSV reader:

* every byte that is not valid UTF-8 becomes one U+FFFD;
* a field that starts with a quote runs to the next lone quote, a doubled quote inside is one
  quote, and LF or CRLF inside quotes are kept as written;
* outside quotes a record ends at LF or CRLF, and empty lines are skipped;
* backslash is an ordinary character;
* the first record is the header; later records are matched to header names, missing and empty
  fields are null and extra fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ratewatch import schemas

WANTED_FIELDS = ("id", "subreddit", "body", "created_utc", "score", "author")

# Parsed records plus the width of the file's header record.
PARSED = StructType(list(schemas.CSV_RECORDS.fields) + [StructField("header_fields", LongType(), False)])


def _make_parser(wanted: tuple[str, ...], columns: tuple[str, ...], chunk: int = 10_000):
    """Build the per-file parser and its batch driver as closures over plain values, so Spark
    ships them to Python workers by value (workers need only the standard library and pandas)."""

    def field_lists(content: bytes):
        """The fields of each record that isn't an empty line, the header's too."""
        import csv
        import io
        import re
        import sys

        csv.field_size_limit(min(sys.maxsize, 2**31 - 1))
        # every byte that is not part of valid UTF-8 becomes one U+FFFD
        text = re.sub("[\udc80-\udcff]", "\ufffd", bytes(content).decode("utf-8", errors="surrogateescape"))
        # Only LF and CRLF end a record; a lone CR is an ordinary character. The standard reader
        # also ends records at a lone CR, so lone CRs travel as a character absent from the file.
        lone_cr = None
        if re.search("\r(?!\n)", text):
            lone_cr = next(chr(c) for c in range(0xE000, 0xF900) if chr(c) not in text)
            text = re.sub("\r(?!\n)", lone_cr, text)
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True, strict=False)
        for fields in reader:
            if fields:
                yield fields if lone_cr is None else [f.replace(lone_cr, "\r") for f in fields]

    def records(content: bytes):
        header = None
        width = 0
        record_no = 0
        for fields in field_lists(content):
            if header is None:
                width = len(fields)
                header = {}
                for i, name in enumerate(fields):
                    header.setdefault(name, i)
                continue
            record_no += 1
            values = []
            for name in wanted:
                i = header.get(name)
                v = fields[i] if i is not None and i < len(fields) else None
                values.append(v if v != "" else None)
            yield record_no, len(fields), values, width

    def parse_batches(batches):
        import pandas as pd

        for pdf in batches:
            rows = []
            for file_id, content in zip(pdf["file_id"], pdf["content"]):
                for record_no, n_fields, values, width in records(content):
                    rows.append([int(file_id), record_no, n_fields, *values, width])
                    if len(rows) == chunk:
                        yield pd.DataFrame(rows, columns=list(columns))
                        rows = []
            yield pd.DataFrame(rows, columns=list(columns))

    return field_lists, records, parse_batches


field_lists, _records, _parse_batches = _make_parser(WANTED_FIELDS, tuple(f.name for f in PARSED.fields))


def parse_file(content: bytes) -> list[tuple]:
    """Record number, field count, wanted fields and header width of each data record."""
    return list(_records(content))


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Every data record of every file (columns ``file_id``, ``content``) with its record
    number, field count, the wanted fields by header name and the header's width."""
    return files.select("file_id", "content").mapInPandas(_parse_batches, PARSED)


def parse_csv_contents(files: DataFrame) -> DataFrame:
    """One row per data record: file_id, record_no, n_fields and the wanted text fields."""
    return parse_csv_files(files).select(*[F.col(f.name) for f in schemas.CSV_RECORDS.fields])
