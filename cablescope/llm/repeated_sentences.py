"""Repeated passages, found as runs of consecutive sentences.

Sentences are compared in pieces: one of ``WINDOW`` words or more is cut before
the word with the smallest hash of every ``WINDOW`` consecutive words in it. So
equal words fall into equal pieces wherever they stand, also where a repeat
begins inside a sentence. From every piece on, a run of ``RUN`` pieces is
hashed, of more if they hold fewer than ``WORDS`` words, of fewer if those hold
``PASSAGE`` words already. The first text that holds a run keeps it; its pieces
are cut anywhere else.

In scripts written without spaces, such as Chinese and Thai, every character
is taken as a word of half the length. Long strings without spaces count as a
word for every 32 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablescope.llm.text import as_bytes, small
from cablescope.session import stored

RUN, PASSAGE, WINDOW = 3, 25, 12
#: Runs of fewer words say too little to be called a repeat.
WORDS = 15
_WORD = re.compile(rb"\S+\s*")
#: A character of Thai, Lao, Tibetan, Burmese, Khmer, Chinese or Japanese, in UTF-8.
_UNSPACED = (rb"(?:\xE0[\xB8-\xBF][\x80-\xBF]|\xE1[\x80-\x82\x9E\x9F][\x80-\xBF]|[\xE3-\xE9][\x80-\xBF]{2}"
             rb"|\xEF[\xA4-\xAB\xBC-\xBE][\x80-\xBF]|\xF0[\xA0-\xB3][\x80-\xBF]{2})")
_CHARACTER = re.compile(_UNSPACED)
_WORD_OR_CHARACTER = re.compile(rb"(?:%b|(?:(?!%b)\S)+)\s*" % (_UNSPACED, _UNSPACED))
_END = re.compile(rb"[.!?\n]+\s*")


def split(text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words, the offset of each and of the end, and the places of the words that begin a sentence."""
    spaced = not _CHARACTER.search(text)
    parts = (_WORD if spaced else _WORD_OR_CHARACTER).findall(text)
    offsets = np.cumsum([len(text) - len(text.lstrip()), *map(len, parts)])
    ends = np.fromiter((m.end() for m in _END.finditer(text)), np.int64)
    begins = np.unique(np.append(np.searchsorted(offsets, ends), 0))
    return text.split() if spaced else [p.rstrip() for p in parts], offsets, begins[begins < len(parts)]


def lengths(words: list[bytes]) -> np.ndarray:
    """Half words before each word and in all."""
    sizes = np.maximum(np.fromiter(map(len, words), np.int64, len(words)) // 16, 2)
    sizes[[w[0] >= 0xE0 and bool(_CHARACTER.match(w)) for w in words]] = 1
    return np.append(0, np.cumsum(sizes))


def pieces(words: list[bytes], begins: np.ndarray) -> np.ndarray:
    """Places of the words that begin a piece: a sentence, or what follows a cut in a long one."""
    n, width = len(words), 1
    if n < WINDOW:
        return begins
    # The last word of equals is the smallest.
    least = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint64, n) << np.uint64(32) | np.arange(n, dtype=np.uint64)[::-1]
    while width < WINDOW:
        step = min(width, WINDOW - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.zeros(n, np.int64)
    starts[begins] = 1
    sentence = np.cumsum(starts)
    least = least[sentence[:n - WINDOW + 1] == sentence[WINDOW - 1:]]
    return np.union1d(begins, n - 1 - (least & np.uint64(2 ** 32 - 1)).astype(np.int64))


def runs(words: list[bytes], begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Places of the first word of each run and of the word after its last, and the run's hash."""
    bounds = np.append(pieces(words, begins), len(words))
    before = lengths(words)[bounds]
    first = np.arange(len(bounds) - 1)
    enough, plenty = (np.searchsorted(before, before[:-1] + 2 * least) for least in (WORDS, PASSAGE))
    last = np.minimum(np.maximum(first + RUN, enough), plenty)
    first, last = first[last < len(bounds)], last[last < len(bounds)]
    at = bounds.tolist()
    hashes = b"".join([xxhash.xxh3_64_digest(b" ".join(words[a:b])) for a, b in zip(at, at[1:])])
    marks = [xxhash.xxh3_64_intdigest(hashes[8 * a:8 * b]) for a, b in zip(first.tolist(), last.tolist())]
    return bounds[first], bounds[last], marks


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        counts, places, stops, marks = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        for text in as_bytes(batch.column(1)):
            words, _, begins = split(text)
            starts, ends, found = runs(words, begins)
            counts.append(len(found))
            places.append(starts)
            stops.append(ends)
            marks += found
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts))),
             *(pa.array(np.concatenate(x).astype(np.int32)) for x in (places, stops)),
             pa.array(marks, pa.uint64()).view(pa.int64())], names=["key", "place", "stop", "mark"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        rows = []
        for text, spans in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist()):
            if not spans:
                rows.append((0, 0, text))
                continue
            _, offsets, begins = split(text)
            kept, at, touched = [], 0, set()
            for span in sorted((s["place"], s["stop"]) for s in spans):
                a, b = offsets[list(span)].tolist()
                kept.append(text[at:max(a, at)])
                at = max(at, b)
                first, last = np.searchsorted(begins, [span[0], span[1] - 1], side="right").tolist()
                touched.update(range(first, last + 1))
            kept = b"".join([*kept, text[at:]])
            rows.append((len(text) - len(kept), len(touched), kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.binary()))
                                )], names=["id", "removed_bytes", "removed_sentences", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, removed_bytes, removed_sentences, text)`` for every row of ``docs``.

    Of each run that occurs more than once the occurrence with the smallest id
    and place stays; all others are cut. ``removed_sentences`` counts the
    sentences cut whole or in part. A NULL text counts as empty. Ids are whole
    numbers of one text each; texts without an id come before all others, and
    rows repeated with their id count as one text. Other columns are ignored.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    rows = rows.withColumn("key", F.coalesce("id", F.xxhash64("text").bitwiseOR(F.lit(-2 ** 63))))
    found = stored(rows.select("key", "text").mapInArrow(_runs, "key long, place int, stop int, mark long"), "sentence-runs")
    first = (found.groupBy("mark").agg(F.count("*").alias("n"), F.min(F.struct("key", "place")).alias("first"))
             .where("n > 1").select("mark", "first"))
    first = stored(first, "first-runs")  # so that Spark can split the join of a very common run
    again = (found.join(first, "mark").where(F.struct("key", "place") != F.col("first"))
             .groupBy("key").agg(F.collect_set(F.struct("place", "stop")).alias("spans")))
    out = rows.join(again, "key", "left").select("id", "text", "spans").mapInArrow(
        _cut, "id long, removed_bytes long, removed_sentences long, kept binary")
    return out.select(F.col("id").alias(id_col), "removed_bytes", "removed_sentences", F.decode("kept", "UTF-8").alias(text_col))
