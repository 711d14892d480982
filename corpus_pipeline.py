"""From raw documents to a training mix, in five stages.

Each stage reads the documents that the one before it kept, and writes its own as Parquet, so a
run that fails can go on from the last stage that finished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm import decontamination, host_quality, near_duplicates, pseudonyms, source_mix
from ratewatch.session import new_workspace, table_path


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a changed text, and its length where the table gives one."""
    sized = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast("long")
    return docs.withColumn("text", text).withColumn("n_chars", sized)


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, given how their source does."""
    return host_quality.judge_documents(docs).where("verdict.kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies. Documents without an id have no group and
    stay, as do all rows that share the id of a first document."""
    return near_duplicates.near_duplicates(docs).where("doc_id is null or copies.component = doc_id").select(*docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which 5 % or more is benchmark text, and cuts such passages from others."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = decontamination.find_benchmark_text(docs, benchmark).where("not benchmark_hits.contaminated")
    clean = decontamination.without_spans(F.col("text"), F.col("benchmark_hits.hit_chars"))
    return _with_text(found, clean).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts pseudonyms in place of personal data."""
    swapped = pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))
    return _with_text(swapped, F.col("text")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often."""
    sized = docs.withColumn("n_words", source_mix.count_words(F.col("text")))
    mixed = source_mix.mix_sources(sized, size="n_words").withColumn("copies", F.col("mix.copies"))
    return mixed.where("copies > 0").select(*docs.columns, "n_words", "copies")


STAGES = [
    ("quality rules", reject_poor_text),
    ("near copies", drop_near_copies),
    ("benchmark text", remove_benchmark_text),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` under ``sf_dir``."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
