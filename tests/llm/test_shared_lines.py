"""Dropping shared lines against a plain-Python version. All texts are made up."""

import collections

import pytest
from pyspark.sql import functions as F

from ratewatch.llm import line_dedup

_TEXTS = [
    None, "", "\n", "this line stands in all of them\nbut this one only here, once",
    "  This line stands in ALL of them\r\nshort\nshort", "this line stands in all of them\nthis line stands in all of them",
    "Ünder zwei Dächern wohnen sie\nshort", "ünder zwei Dächern wohnen sie\nlast", "Ünder zwei dächern wohnen sie",
    "Ünder zwei Dächern wohnen sie \t", "\n".join(["a line that repeats in one text"] * 70 + ["this line stands in all of them"]),
    "\n".join(f"numbered line of some length {i}" for i in range(300)),
    "\n".join(f"numbered line of some length {i}" for i in range(0, 300, 7)),
    "\n".join(f"Numbered line of some length {i}" for i in range(0, 300, 70)), "x" * 50_000 + "\nthis line stands in all of them",
]


def _key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def _expected(rows):
    holders = collections.defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(_key(line)) >= 20:
                holders[_key(line)].add(doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        yield doc, text, [x for x in lines if len(holders[_key(x)]) < 3 or doc is None or doc == max(holders[_key(x)])]


@pytest.mark.parametrize("busiest", [1, 1000])
def test_shared_lines_stay_in_the_last_document(spark, busiest):
    rows = list(enumerate(_TEXTS)) + [(4, _TEXTS[4]), (5, "another text of document five\nshort"), (None, _TEXTS[3])]
    docs = spark.createDataFrame([(d, t, "old", 1, 2) for d, t in rows], "doc_id long, text string, keep string, line int, version int")
    found = line_dedup.drop_shared_lines(docs.repartition(3), busiest=busiest)
    assert sorted(found.columns) == sorted(docs.columns)
    kept = found.select("doc_id", "text", line_dedup.kept_lines(line_dedup.split_lines(F.col("text")), F.col("keep")).alias("kept"))
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, _expected(rows)))


def test_no_documents_lose_no_lines(spark):
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
