"""The corpus pipeline as a whole."""

from __future__ import annotations

import corpus_pipeline
from cablescope.session import stored


def test_stages_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Made-up odd rows: no id, no text, no letters, repeated rows.
    odd = spark.createDataFrame([(None, "the thing with no id", "en", None, 1), (10 ** 6, None, None, None, None), (10 ** 6 + 1, "123", "en", "src0", 3)], docs.schema)
    docs = docs.unionByName(odd).unionByName(docs.limit(3))
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stored(stage(spark, docs, sf0001), "test")
        assert out.columns == docs.columns
        docs = out
        sizes.append(docs.count())
    assert sizes[1] == sizes[0] - 2 and sizes[2] == sizes[1] and sizes[3] < sizes[2]
    coded = corpus_pipeline.token_ids(spark, docs, sf0001)
    assert coded.count() == docs.count() and coded.where("NOT parity OR NOT restored").count() == 0


def test_empty_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
