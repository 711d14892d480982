"""Parsing CSV files in storage, each by many tasks.

Spark's text source cuts files into ranges of whole lines. As a quoted field may hold line ends, a
range can start inside a record. So the files are read twice:

1. For each range, find whether it ends inside a quoted field, for either state it may start in. From
   this small table follows the state that each range does start in.
2. Each range parses the records that lie in it. Pieces of records that cross ranges are put together
   by the range that they start in, and parsed then.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch import schemas
from ratewatch.operators.ordinal import running_total
from ratewatch.sources.csv_text import WANTED_FIELDS, field_lists

_FILE_ID = r"((?:(?<=/)-)?\d+)\.csv$"
_MIN_RANGES, _RANGE_BYTES = "spark.sql.files.minPartitionNum", "spark.sql.files.maxPartitionBytes"
#: Matches a line that starts a record and ends inside a quoted field.
_OPEN = re.compile(rb'(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),)*+"(?:[^"]++|"")*+\Z')
_CHUNK = 5_000  # lines parsed at once


def _file_id(path):
    return F.coalesce(F.regexp_extract(path, _FILE_ID, 1).try_cast("bigint"), F.lit(0))


def _ends_open(line: bytes, is_open: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one is before it."""
    if b'"' not in line:
        return is_open
    return _OPEN.match(b'"' + line if is_open else line) is not None


def _lines_by_range(batches):
    """(file_id, start, size, line) of each row; the lines of a range follow one another."""
    for pdf in batches:
        yield from zip(pdf["file_id"].tolist(), pdf["start"].tolist(), pdf["size"].tolist(), pdf["line"])


def _range_states(batches):
    import itertools

    import pandas as pd

    for (file_id, start, size), rows in itertools.groupby(_lines_by_range(batches), lambda r: r[:3]):
        if_closed, if_open, closes, n_bytes = False, True, False, 0
        for *_, line in rows:
            same = if_closed == if_open
            if_closed = _ends_open(line, if_closed)
            if_open = if_closed if same else _ends_open(line, if_open)
            closes |= not if_open
            n_bytes += len(line) + 1
        yield pd.DataFrame({"file_id": [file_id], "start": [start], "size": [size], "if_closed": [if_closed],
                            "if_open": [if_open], "closes": [closes], "n_bytes": [n_bytes]})


def _owners(states) -> tuple[dict, set]:
    """For each range, the start of the range whose last record it goes on with (None without one);
    and the last range of each file that has no line end at its end."""
    owners, unended, n_bytes = {}, set(), 0
    file_id = owner = None
    for i, r in enumerate(states):
        if r.file_id != file_id:
            file_id, owner, n_bytes = r.file_id, None, 0
        owners[r.file_id, r.start] = owner
        if owner is None:
            owner = r.start if r.if_closed else None
        elif r.closes:
            owner = r.start if r.if_open else None
        n_bytes += r.n_bytes
        last = i + 1 == len(states) or states[i + 1].file_id != file_id
        if last and n_bytes - r.size in (1, -2):  # the text source leaves out a byte order mark of 3 bytes
            unended.add((r.file_id, r.start))
    return owners, unended


def _range_parser(owners: dict, unended: set):
    def parse(batches):
        import itertools

        import pandas as pd

        def table(file_id, start, first, records):
            return pd.DataFrame({"file_id": file_id, "start": start, "n": range(first, first + len(records)),
                                 "fields": records, "owner": None, "piece": None})

        def piece(file_id, start, n, owner, lines):
            content = b"".join(lines)
            return pd.DataFrame({"file_id": [file_id], "start": [start], "n": [n], "fields": [None], "owner": [owner],
                                 "piece": [content]})

        for (file_id, start), rows in itertools.groupby(_lines_by_range(batches), lambda r: r[:2]):
            owner = owners[file_id, start]
            is_open, n, lines, whole = owner is not None, 0, [], 0
            for *_, line in rows:
                is_open = _ends_open(line, is_open)
                lines.append(line + b"\n")
                if is_open:
                    continue
                whole = len(lines)
                if owner is not None:
                    yield piece(file_id, start, -1, owner, lines)
                    owner, lines, whole = None, [], 0
                elif whole >= _CHUNK:
                    records = list(field_lists(b"".join(lines)))
                    if records:
                        yield table(file_id, start, n, records)
                    n, lines, whole = n + len(records), [], 0
            records = list(field_lists(b"".join(lines[:whole])))
            if records:
                yield table(file_id, start, n, records)
            if lines[whole:]:
                if (file_id, start) in unended:
                    lines[-1] = lines[-1][:-1]
                going_on = owner is not None
                yield piece(file_id, start, -1 if going_on else n + len(records), owner if going_on else start, lines[whole:])

    return parse


def _parse_joined(batches):
    for pdf in batches:
        pdf["fields"] = [next(field_lists(b"".join(p["piece"] for p in pieces))) for pieces in pdf["pieces"]]
        yield pdf[["file_id", "start", "n", "fields"]]


def read_csv_files(spark: SparkSession, path: str, folder: str, range_bytes: int | None = None) -> DataFrame:
    """Every data record of the CSV file or folder ``path``, as ``parse_csv_contents`` gives them.

    The number at the end of a file's name is its ``file_id`` (0 without one); two files with the same
    number are an error. Parsed records are kept under ``folder``. A range has up to ``range_bytes``, or
    as many as Spark's setting for file partitions says."""
    names = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).select(_file_id("path").alias("file_id"))
    twice = names.groupBy("file_id").count().where("count > 1").first()
    if twice is not None:
        raise ValueError(f"{twice['count']} CSV files under {path} have the number {twice.file_id}")
    lines = spark.read.option("pathGlobFilter", "*.csv").text(path, lineSep="\n").select(
        _file_id("_metadata.file_path").alias("file_id"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("size"), F.col("value").cast("binary").alias("line"))

    # Both reads must cut the files alike, also when executors come or go between them.
    before = {name: spark.conf.get(name, None) for name in (_MIN_RANGES, _RANGE_BYTES)}
    spark.conf.set(_MIN_RANGES, before[_MIN_RANGES] or str(spark.sparkContext.defaultParallelism))
    if range_bytes:
        spark.conf.set(_RANGE_BYTES, range_bytes)
    try:
        states = lines.mapInPandas(_range_states, "file_id long, start long, size long, if_closed boolean, if_open boolean, "
                                   "closes boolean, n_bytes long").collect()
        lines.mapInPandas(
            _range_parser(*_owners(sorted(states))), "file_id long, start long, n long, fields array<string>, owner long, piece binary"
        ).write.parquet(f"{folder}/ranges")
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    parsed = spark.read.parquet(f"{folder}/ranges")
    joined = parsed.where("piece is not null").groupBy("file_id", F.col("owner").alias("start")).agg(
        F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct(F.col("start").alias("at"), "piece"))).alias("pieces"))
    records = parsed.where("piece is null").select("file_id", "start", "n", "fields").unionByName(
        joined.mapInPandas(_parse_joined, "file_id long, start long, n long, fields array<string>"))
    headers = records.groupBy("file_id").agg(F.min_by("fields", F.struct("start", "n")).alias("header"))
    ends = running_total(records.groupBy("file_id", "start").agg(F.count(F.lit(1)).alias("total")), ["file_id"], ["start"], "total", "end")
    place = {name: F.array_position("header", name) for name in WANTED_FIELDS}
    return records.join(headers, "file_id").join(ends, ["file_id", "start"]).select(
        "file_id", (F.col("end") - F.col("total") + F.col("n")).alias("record_no"), F.size("fields").cast("long").alias("n_fields"),
        *[F.when(at > 0, F.nullif(F.get("fields", at - 1), F.lit(""))).alias(name) for name, at in place.items()],
    ).where("record_no > 0").select(*[f.name for f in schemas.CSV_RECORDS.fields])
