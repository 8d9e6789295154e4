"""The corpus operators applied to whole tables of a folder.

Each function takes (spark, tables_dir) and reads ``<tables_dir>/<table>.parquet``.
Vocabulary files are taken from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cablescope.llm import (
    credentials,
    embedding_dedup,
    language,
    lexical_search,
    nearest,
    repeated_passages,
    repeated_sentences,
    sentencepiece_codec,
    simhash,
    site_lines,
    source_divergence,
    source_mix,
)
from cablescope.llm import token_counts as counting


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which documents exceed a context of 2,048 tokens."""
    return counting.token_counts(_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more, and their groups."""
    return embedding_dedup.near_duplicates(_table(spark, tables_dir, "embeddings"))


def sentencepiece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, compared with the reference library and decoded back."""
    return sentencepiece_codec.encode(_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere, as a digest."""
    return repeated_passages.remove_repeats(_table(spark, tables_dir, "documents"), length=200).drop("kept")


def weighted_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    return source_mix.mix(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2)


def repeated_sentence_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the sentence runs that an earlier document or passage holds."""
    return repeated_sentences.remove_repeats(_table(spark, tables_dir, "documents"))


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand on more than a tenth of its source's documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return site_lines.drop_common_lines(docs, dropped_col="dropped_lines")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document from its text, its declared language and its source; NULL if it fits none."""
    docs = _table(spark, tables_dir, "documents")
    return language.identify(docs).select(
        "doc_id", F.col("lang").alias("declared"), "identified.*",
        F.col("identified.language").isNotNull().alias("accepted"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest.nearest(_table(spark, tables_dir, "embeddings"))


def source_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence.divergence(_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match the text of each benchmark item."""
    index = lexical_search.build_index(_table(spark, tables_dir, "documents"))
    found = lexical_search.search(index, _table(spark, tables_dir, "benchmark"))
    return found.withColumnsRenamed({"item": "item_id", "doc": "doc_id"})


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and all places, with those of linked credential parts."""
    found = credentials.scan(_table(spark, tables_dir, "documents"))

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = '{kind}')) AS long) AS n_{kind}") for kind in credentials.BASE]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
