"""Language identification that fuses evidence by Bayes' rule.

The text's fit to letter statistics of each language, the language that the
document declares, its address suffix and its host are combined into one
posterior. Letter statistics are counted over all documents that declare one of
the languages. Host priors are shares of languages among the host's texts,
smoothed by those of its suffix, which are smoothed by those of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablescope.llm.text import as_bytes, small
from cablescope.session import stored

#: Trust in a declared language, documents that a smoothing prior weighs, and the prior of "none of the languages".
DECLARED, SMOOTHING, UNKNOWN = 0.9, 20.0, 0.01
#: Neighbouring letter triples overlap, so each counts for a third.
WEIGHT = 1 / 3
LETTERS = 64
#: A to Z as 1 to 26, bytes of other letters above, all else 0.
_LETTER = bytes(b - 64 if 65 <= b <= 90 else b - 96 if 97 <= b <= 122 else 27 + b % 37 if b >= 128 else 0 for b in range(256))
#: Texts are scored in parts of about this size, which stay in a processor's cache.
SLICE_BYTES = 1 << 17


def triples(text: bytes) -> np.ndarray:
    """Codes of all letter triples with at most one gap between words."""
    a = np.frombuffer(text.translate(_LETTER), np.uint8).astype(np.int32)
    code = (a[:-2] * LETTERS + a[1:-1]) * LETTERS + a[2:]
    return code[(a[:-2] > 0).astype(np.int8) + (a[1:-1] > 0) + (a[2:] > 0) >= 2]


def slices(text: bytes) -> Iterator[bytes]:
    """The text in parts that share two bytes, so that every triple is in one of them."""
    return (text[at:at + SLICE_BYTES + 2] for at in range(0, len(text), SLICE_BYTES))


def scores(texts: Sequence[bytes], model: np.ndarray) -> np.ndarray:
    """How well each row of ``model`` fits each text; NaN for texts without letters.

    Many short texts are scored in one go, long ones in slices. Every part
    stands between blanks, which count as the ends of its words.
    """
    found, letters = np.zeros((len(texts), len(model))), np.zeros(len(texts), np.int64)
    rows: list[int] = []
    parts: list[bytes] = []
    size = 0

    def add() -> None:
        a = np.frombuffer((b"  " + b"  ".join(parts) + b"   ").translate(_LETTER), np.uint8)
        starts = np.cumsum([0, *(len(x) + 2 for x in parts[:-1])])
        seen = (a > 0).astype(np.int8)
        a = a.astype(np.int32)
        code = (a[:-2] * LETTERS + a[1:-1]) * LETTERS + a[2:]
        code[seen[:-2] + seen[1:-1] + seen[2:] < 2] = 0  # of three blanks, which count for nothing
        for k, row in enumerate(model):
            fit = row[code]
            fit[code == 0] = 0
            np.add.at(found[:, k], rows, np.add.reduceat(fit, starts, dtype=np.float64))
        np.add.at(letters, rows, np.add.reduceat(seen, starts, dtype=np.int64))

    for k, text in enumerate(texts):
        for part in slices(text):
            rows.append(k)
            parts.append(part)
            size += len(part)
            if size >= SLICE_BYTES:
                add()
                rows, parts, size = [], [], 0
    if parts:
        add()
    found[letters == 0] = np.nan
    return found


def letter_model(docs: DataFrame, text: Column, declared: Column, languages: Sequence[str]) -> np.ndarray:
    """Log probabilities of letter triples (languages + 1 rows; the last fits any letters alike)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), LETTERS ** 3), np.int64)
        for batch in small(batches):
            groups: dict[int, list[bytes]] = {}
            for k, x in zip(batch.column(1).to_pylist(), as_bytes(batch.column(0))):
                groups.setdefault(k, []).append(x)
            for k, texts in groups.items():
                for part in slices(b"  ".join(texts)):
                    total[k] += np.bincount(triples(part), minlength=LETTERS ** 3)
        k, code = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(code), pa.array(total[k, code])], names=["k", "code", "n"])

    number = F.array_position(F.array(*map(F.lit, languages)), F.lower(declared)).cast("int") - 1
    counted = docs.select(text.alias("text"), number.alias("k")).where("k >= 0").mapInArrow(run, "k long, code long, n long")
    found = counted.groupBy("k", "code").agg(F.sum("n").alias("n")).toPandas()  # bounded by languages x triples
    counts = np.zeros((len(languages), LETTERS ** 3))
    counts[found["k"], found["code"]] = found["n"]
    seen = max(27 ** 3, int((counts.sum(0) > 0).sum()))
    logs = np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * seen))
    logs[counts.sum(1) == 0] = -1e3  # a language without any document
    return np.vstack([logs, np.full(LETTERS ** 3, -np.log(seen))]).astype(np.float32)


def host_priors(docs: DataFrame, languages: int) -> DataFrame:
    """``(host, prior)`` from ``(host, suffix, best)``; ``best`` is the language number that fits the text best, or NULL."""
    counts = [F.count_if(F.col("best") == k).cast("double").alias(f"n{k}") for k in range(languages)]
    names = [f"n{k}" for k in range(languages)]
    # Stored, as it is read three times and each would score all texts anew.
    hosts = stored(docs.groupBy("host", "suffix").agg(*counts), "host-languages")
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(n).alias(f"s{n}") for n in names]).withColumnRenamed("suffix", "x")
    every = np.array([x or 0.0 for x in hosts.agg(*[F.sum(n) for n in names]).first()])
    every = (every + 1) / (every.sum() + languages)

    def smooth(columns: list[str], towards: list[Column]) -> list[Column]:
        total = reduce(Column.__add__, [F.col(c) for c in columns]) + SMOOTHING
        return [(F.col(c) + SMOOTHING * p) / total for c, p in zip(columns, towards)]

    by_suffix = smooth([f"s{n}" for n in names], [F.lit(float(p)) for p in every])
    return (hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("x")))
            .select("host", F.array(*smooth(names, by_suffix)).alias("prior")))


def identify(docs: DataFrame, languages: Sequence[str] = ("de", "en", "es", "fr"), text_col: str = "text",
             declared: str | Column = "lang", host: str | Column = "source", out: str = "identified") -> DataFrame:
    """``docs`` with a struct ``out``: ``language`` (NULL for none of ``languages``) and ``confidence``.

    ``declared`` is the language that a document or its markup states, ``host``
    the host name of its address; what follows the last dot is the suffix. A
    declared language that is NULL or not in ``languages`` says nothing. A text
    without letters, NULL included, fits none of the languages. Other columns
    and all rows are kept; a column named like ``out`` is replaced.
    """
    docs = docs.drop(out)
    text = docs[text_col]
    declared, host = (F.col(c) if isinstance(c, str) else c for c in (declared, host))
    n = len(languages)
    model = docs.sparkSession.sparkContext.broadcast(letter_model(docs, text, declared, languages))

    @F.arrow_udf("array<double>")
    def fit(texts: pa.Array) -> pa.Array:
        parts = [scores(as_bytes(texts.slice(at, 500)), model.value) * WEIGHT for at in range(0, len(texts), 500)]
        found = np.concatenate(parts) if parts else np.zeros((0, n + 1))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), n + 1).cast(pa.list_(pa.float64()))
        return pc.if_else(pa.array(np.isnan(found[:, 0])), pa.scalar(None, lists.type), lists)

    known = F.array(*[F.lit(x) for x in languages])
    stated = F.coalesce(F.array_position(known, F.lower(declared)), F.lit(0)).cast("int")
    marked = docs.select("*", fit(text).alias("__fit"), host.alias("__host"), stated.alias("__stated"))
    best = F.array_position(F.slice("__fit", 1, n), F.array_max(F.slice("__fit", 1, n))).cast("int") - 1
    suffix = F.when(F.col("__host").contains("."), F.substring_index("__host", ".", -1))
    priors = host_priors(marked.select(F.col("__host").alias("host"), suffix.alias("suffix"), best.alias("best")), n)
    # Stored, its size is known before the join: while it is small, the texts need no shuffle.
    priors = stored(priors, "host-priors").select(F.col("host").alias("__h"), F.col("prior").alias("__prior"))
    joined = marked.join(priors, F.col("__host").eqNullSafe(F.col("__h")), "left")

    def weigh(k: int) -> Column:
        said = F.when(F.col("__stated") == 0, 1.0).when(F.col("__stated") == k + 1, DECLARED).otherwise((1 - DECLARED) / max(1, n - 1))
        return F.col("__fit")[k] + F.log(said) + F.log(F.col("__prior")[k] * (1 - UNKNOWN))

    weights = F.array(*[weigh(k) for k in range(n)], F.col("__fit")[n] + F.log(F.lit(UNKNOWN / n)))
    joined = joined.withColumn("__w", weights)
    top = F.array_max("__w")
    share = 1 / F.aggregate("__w", F.lit(0.0), lambda total, w: total + F.exp(w - top))
    language = F.get(known, F.array_position("__w", top).cast("int") - 1)
    return joined.select(*[docs[c] for c in docs.columns], F.when(F.col("__fit").isNull(), F.struct(
        F.lit(None).cast("string").alias("language"), F.lit(1.0).alias("confidence"))).otherwise(
        F.struct(language.alias("language"), share.alias("confidence"))).alias(out))
