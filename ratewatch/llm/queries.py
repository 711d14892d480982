"""Jobs over the text tables: each reads whole tables under a folder and returns one row per
document, with figures that can be compared from run to run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm import (
    decontamination, host_quality, importance, lattice_lm, lexical_search, line_dedup, near_duplicates, pseudonyms,
    quality_model, source_mix, token_prefixes,
)
from ratewatch.session import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def judge_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on each document, by its own counts and its source's failure rate."""
    judged = host_quality.judge_documents(read(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", *[f"verdict.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules",
        "host_rate")])


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text with pseudonyms for personal data, and what was replaced."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good text, learned from four fifths of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read(spark, data_dir, "labels").where(in_fold("doc_id", 5) != 0)
    scored = quality_model.score_quality(docs, labels, metadata=("n_chars",))
    return scored.select("doc_id", (in_fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and how much of it fits a context of 4096."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_prefixes.count_tokens(docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0))), 4096)
    return counted.select("doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), "tokens.n_tokens",
                          (F.col("tokens.n_tokens") > 4096).alias("over_limit"), "tokens.fit_chars")


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    hits = decontamination.find_benchmark_text(docs, read(spark, data_dir, "benchmark")).select("doc_id", "benchmark_hits.*")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of each document, learned from six sevenths of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 7) == 2
    scored = lattice_lm.score_documents(docs, training=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "likelihood.*")


def link_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    linked = near_duplicates.near_duplicates(docs)
    return linked.select("doc_id", "copies.n_shingles", F.col("copies.component").alias("component_id"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = read(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", source_mix.count_words(F.col("text")).alias("size")).checkpoint()
    mixed = source_mix.mix_sources(sizes)
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target",
                        (F.col("size") * F.col("mix.copies")).alias("taken"))


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because other documents hold them, and what stays."""
    docs = line_dedup.drop_shared_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    lines = docs.select("doc_id", line_dedup.split_lines(F.col("text")).alias("lines"), "keep")
    kept = lines.select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                        line_dedup.kept_lines(F.col("lines"), F.col("keep")).alias("kept"))
    return kept.select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                       F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draw of a tenth of the documents, those likelier that read more like the benchmark."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    drawn = importance.resample(docs, read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that answer each benchmark item best."""
    return lexical_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
