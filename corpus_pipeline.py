"""Prepares the documents of a folder for training, in stages from raw texts to token ids.

Each stage takes (spark, docs, tables_dir) and returns the documents that it
keeps, as it leaves them. Between stages the documents are written to the
shared work folder and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablescope.llm import language, sentencepiece_codec, simhash, site_lines, source_mix
from cablescope.llm.queries import vocabulary
from cablescope.session import stored, temporary_tables


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages; those that fit none go."""
    return language.identify(docs, out="__found").where("__found.language IS NOT NULL").select(*docs.columns)


def without_site_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the boilerplate lines of their source."""
    return site_lines.drop_common_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows that repeat its id go as well. Documents without an id can't be told
    apart and stay.
    """
    groups = simhash.near_duplicates(docs, shingle=3, radius=2)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL"))).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them; those without an id stay once."""
    copies = source_mix.mix(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("copies").cast("int").alias("__copies"))
    taken = docs.join(copies, "doc_id").where("__copies > 0").withColumn("__copy", F.explode(F.expr("sequence(1, __copies)")))
    return taken.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with its id, language and source."""
    return sentencepiece_codec.encode(docs, vocabulary("piece_bpe_32k.model"), keep=("doc_id", "lang", "source"))


STAGES = [
    ("language", known_languages),
    ("site lines", without_site_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to ``documents``; only the last one's table stays in the work folder."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    with temporary_tables(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, tables_dir), "corpus", keep=name == STAGES[-1][0])
    return docs
