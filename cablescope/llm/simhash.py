"""Near-duplicate texts by SimHash: fingerprints of word shingles, compared exactly in tiles.

Two fingerprints within ``radius`` bits of each other also differ by at most
``radius`` in the population counts of their segments. Distinct fingerprints
are put in tiles by those counts, and only tiles whose counts are close enough
are compared, with numpy exclusive-or and bit counts. Copies of a text share
one fingerprint, so their number does not matter for the comparison.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablescope.functions.components import connected_components
from cablescope.llm.text import as_bytes, forest, small
from cablescope.session import stored

#: Fingerprints compared at once on either side; shingles hashed at once.
BLOCK, CHUNK = 1024, 1 << 16
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of one text: a bit is 1 if set in over half of their XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    parts = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if n > 1 or len(words) == shingle else iter([b" ".join(words)])
    bits = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        size = min(CHUNK, n - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in itertools.islice(parts, size)), "<u8", size)
        bits += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``(id, fingerprint)`` as longs for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = [fingerprint(text, shingle) for text in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["id", "fingerprint"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _offsets(segments: int, radius: int) -> list[int]:
    """Tile key differences to compare: zero, and one of each pair of opposite differences."""
    found = [()]
    for _ in range(segments):
        found = [(*x, d) for x in found for d in range(-radius, radius + 1) if sum(map(abs, x)) + abs(d) <= radius]
    return [sum(d << 8 * k for k, d in enumerate(x)) for x in found if x >= (0,) * segments]


def close_pairs(values: DataFrame, radius: int, segments: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Each compared pair of blocks gives a spanning forest of its links, so a
    large group of near copies costs a row for each member and block, not for
    each pair. More ``segments`` make more and smaller tiles; the links found
    are the same.
    """
    width = 64 // segments
    mask = (1 << width) - 1
    key = sum((F.shiftleft(F.bit_count(F.shiftrightunsigned("fingerprint", width * k).bitwiseAND(F.lit(mask))).cast("long"), 8 * k)
               for k in range(1, segments)), F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(mask))).cast("long"))
    tiled = values.select("fingerprint", key.alias("tile"))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = (tiled.join(sizes, "tile")
              .groupBy("tile", F.expr("pmod(xxhash64(fingerprint), blocks)").alias("block"))
              .agg(F.collect_list("fingerprint").alias("members")))
    blocks = stored(blocks, "simhash-tiles")
    visits = blocks.select(
        F.explode(F.array(*[F.lit(x).cast("long") for x in _offsets(segments, radius)])).alias("by"),
        (F.col("tile") + F.col("by")).alias("tile"), F.col("block").alias("other"), F.col("members").alias("visitors"))
    pairs = blocks.join(visits, "tile").where("by <> 0 OR block <= other").select("members", "visitors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            left, right = batch.columns
            for k in range(batch.num_rows):
                a, b = left[k].values.to_numpy(), right[k].values.to_numpy()
                # Of signed numbers, numpy counts the bits of the absolute value.
                i, j = np.nonzero(np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64)) <= radius)
                both = np.concatenate([a, b])
                root = forest(i, j + len(a), len(both))
                found.append(np.array([both, both[root]])[:, both != both[root]])
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Texts are lower-cased in A-Z and cut into words at ASCII white space;
    every run of ``shingle`` words is hashed, repeats included (fewer words:
    the whole text as one run). A text without words, NULL included, has
    fingerprint zero and links like any other. Texts whose fingerprints differ
    in at most ``radius`` bits are linked; ``component_id`` is the smallest id
    reachable by links. Repeated rows share a component; a NULL id is never
    the smallest unless a component has no other. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    found = connected_components(close_pairs(classes.select("fingerprint"), radius), "a", "b")
    group = F.coalesce("component", "fingerprint")
    placed = (classes.join(found, classes.fingerprint == found.node, "left")
              .select("fingerprint", "least", group.alias("component")))
    heads = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    heads = placed.join(heads, "component").select("fingerprint", "component_id")
    return (marked.join(heads, "fingerprint")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
