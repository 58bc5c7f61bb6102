"""Corpus-preparation jobs over the tables of a data folder, with production settings.

Each job is ``job(spark, data_dir)`` and returns a DataFrame with one row per document.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.byte_pairs import BytePairs, encode_documents, read_ranks
from ledgermatch.llm.decontamination import find_test_passages
from ledgermatch.llm.exact_dedup import exact_duplicate_groups
from ledgermatch.llm.language_id import identify_languages, train_languages
from ledgermatch.llm.line_dedup import repeated_lines
from ledgermatch.llm.mixing import mix_sources
from ledgermatch.llm.periodic_runs import periodic_runs
from ledgermatch.llm.secret_scan import find_secrets
from ledgermatch.llm.sharding import assign_shards
from ledgermatch.llm.simhash_dedup import near_duplicate_groups
from ledgermatch.llm.texts import id_bucket, read_table
from ledgermatch.llm.token_counts import count_tokens
from ledgermatch.llm.toxicity import score_toxicity, train_toxicity
from ledgermatch.llm.whitening import whitened_embeddings

SHARDS = 40
CONTEXT_TOKENS = 1024


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: SimHash of 4-word shingles, links at 4 bits or fewer."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document enter a mix of 1.5 times the corpus with source weights 3, 1, 2."""
    return mix_sources(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def test_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of 10 words in every document."""
    return find_test_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the ids; the rest is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (id_bucket(F.col("doc_id"), 4) == 2).alias("held_out")
    model = train_languages(documents.where(~held_out))
    found = identify_languages(documents, model)
    return found.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids; the rest is held out."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = (id_bucket(F.col("doc_id"), 5) == 0).alias("held_out")
    model = train_toxicity(documents, labels.where(~held_out))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the tokenizer ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    return count_tokens(read_table(spark, data_dir, "documents"), definition, CONTEXT_TOKENS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document: 40 runs of equal row counts along a Hilbert curve."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS)


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines to drop from every document because an equal or nearly equal one stays elsewhere."""
    return repeated_lines(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with parts of credentials that lie within 200 characters."""
    return find_secrets(read_table(spark, data_dir, "documents"), scope=200)


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document and what they decode to, as digests.

    The ranks are those of ``byte_bpe_multi_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names.
    """
    lines = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_text(encoding="ascii").splitlines()
    documents = read_table(spark, data_dir, "documents")
    encoded = encode_documents(documents, BytePairs(read_ranks(lines)).learn(documents))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def principal_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first four principal components, in steps of 1/256."""
    return whitened_embeddings(read_table(spark, data_dir, "embeddings"), components=4, scale=256)


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest one, and digests of all runs and of the text left."""
    found = periodic_runs(documents, least_words=6, exponent=4)
    # greatest length, then smallest start and period
    ranked = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("at"), (-r["period"]).alias("by")))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = found.withColumn("longest", F.array_max(ranked)).withColumn("listed", F.concat(F.array_join(listed, "\n"), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.by")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.at")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * longest.length div -longest.by").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.col("listed")).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
