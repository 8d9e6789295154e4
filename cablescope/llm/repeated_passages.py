"""Byte passages that occur more than once, found with a sparse enhanced suffix array.

A passage of ``length`` bytes always holds an anchor: the k-mer with the
smallest hash in it, which is the same wherever the passage occurs. So only
suffixes at anchors need sorting. Those of one k-mer are sorted by what follows
them, and a stack scan over their common prefixes gives the tree of intervals
in which every suffix shares a prefix, with all occurrences. An interval is
then extended to the left as far as its members agree; where they differ, the
repeat is maximal. Anchors whose surroundings are equal as a whole need only
one suffix between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablescope.llm.text import as_bytes
from cablescope.session import stored

#: Positions hashed at once, and bytes of text joined at once.
CHUNK, SLICE_BYTES = 1 << 16, 1 << 21
#: A k-mer with more different surroundings than this is compared window by window in Spark.
GROUP = 4000
_ODD = np.random.default_rng(7).integers(1 << 62, size=16, dtype=np.uint64) | np.uint64(1)
_BYTE = np.random.default_rng(8).integers(1 << 63, size=256, dtype=np.uint64)
_PLACE = np.uint64((1 << 21) - 1)


def kmer_size(length: int) -> int:
    """Bytes of a k-mer: a power of two, at most half the length."""
    return 1 << max(0, (length // 2).bit_length() - 1)


def _kmers(data: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of the ``k`` bytes that start at each position."""
    h, size, level = _BYTE[data], 1, 0
    while size < k:
        h = h[:-size] * _ODD[level] + h[size:]
        size, level = 2 * size, level + 1
    h ^= h >> np.uint64(32)
    return h * _ODD[15]


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, position, k-mer hash) of the anchors of all passages within each text."""
    k = kmer_size(length)
    span = length - k + 1
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, np.maximum(starts, ends - length + 1), 1)
    np.add.at(change, ends, -1)
    whole = np.cumsum(change[:-1]) == 0  # a passage that starts here ends in the same text
    found, hashes = [], []
    for at in range(0, len(data) - length + 1, CHUNK):
        h = _kmers(data[at:at + CHUNK + length - 1], k)
        least, size = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64), 1
        while 2 * size <= span:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < span:
            least = np.minimum(least[:size - span], least[span - size:])
        place = np.unique((least & _PLACE)[whole[at:at + len(least)]].astype(np.int64))
        found.append(place + at)
        hashes.append(h[place])
    places, first = np.unique(np.concatenate(found), return_index=True)
    text = np.searchsorted(ends, places, side="right")
    return text, places - starts[text], np.concatenate(hashes)[first].view(np.int64)


def _anchor_rows(length: int):
    before = length - kmer_size(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start, size = as_bytes(batch.column(1)), 0, 0
            for k, text in enumerate(texts):
                size += len(text)
                if size < SLICE_BYTES and k < len(texts) - 1:
                    continue
                part = texts[start:k + 1]
                number, place, kmer = anchors(part, length)
                around = np.fromiter(
                    (xxhash.xxh3_64_intdigest(part[n][max(0, p - before):p + length], min(p, before))
                     for n, p in zip(number.tolist(), place.tolist())), np.uint64, len(place))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(number + start)), pa.array(place.astype(np.int32)), pa.array(kmer),
                     pa.array(around.view(np.int64))], names=["key", "place", "kmer", "around"])
                start, size = k + 1, 0

    return run


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """(first, end, depth) of the common-prefix intervals of a sorted suffix list.

    ``prefixes[k]`` is the common prefix of suffixes ``k - 1`` and ``k``.
    """
    stack: list[tuple[int, int]] = []
    for k in range(1, len(prefixes) + 1):
        shared, first = prefixes[k] if k < len(prefixes) else 0, k - 1
        while stack and stack[-1][0] > shared:
            depth, first = stack.pop()
            yield first, k, depth
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def extents(lefts: list[bytes], rights: list[bytes], length: int) -> tuple[list[int], list[int]]:
    """How far left and right each suffix of one k-mer lies in repeats of ``length`` bytes or more.

    ``rights`` are sorted; ``lefts`` hold what comes before, nearest byte first.
    """
    n = len(rights)
    left, right = [0] * n, [0] * n
    longest = max(map(len, lefts))
    for first, end, depth in intervals([0] + [common(a, b) for a, b in zip(rights, rights[1:])]):
        if depth + longest < length:
            continue
        members = sorted(range(first, end), key=lefts.__getitem__)
        agree = [0] + [common(lefts[a], lefts[b]) for a, b in zip(members, members[1:])] + [0]
        for k, member in enumerate(members):
            back = max(agree[k], agree[k + 1])
            if back + depth >= length:
                left[member], right[member] = max(left[member], back), max(right[member], depth)
    return left, right


def _scan(length: int):
    """Streams suffixes sorted by k-mer and text; gives the extents of those in a repeat."""

    def close(group: list[tuple]) -> list[tuple[int, int, int, int]]:
        group = list({g[1]: g for g in group}.values())  # repeated rows give the same suffix again
        left, right = extents([g[2][::-1] for g in group], [g[3] for g in group], length)
        return [(g[0], g[1], a, b) for g, a, b in zip(group, left, right) if b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kmer", "around", "back", "ahead"]
        group: list[tuple] = []
        for batch in batches:
            found: list[tuple[int, int, int, int]] = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and group[0][0] != row[0]:
                    found += close(group)
                    group = []
                group.append(row)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(4)], names=names)
        if group:
            found = close(group)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(4)], names=names)

    return run


def _surroundings(before: int, length: int):
    """Cuts the bytes before and from each wanted anchor out of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(a["kmer"], a["around"], text[max(0, a["place"] - before):a["place"]], text[a["place"]:a["place"] + length])
                    for text, wanted in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist()) for a in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                names=["kmer", "around", "before", "after"])

    return run


def _by_window(suffixes: DataFrame, before: int, length: int) -> DataFrame:
    """The extents that ``_scan`` gives, from the count of every window: for k-mers of any number of suffixes."""
    windows = (suffixes.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(before))))
               .where("back <= octet_length(before) AND back + octet_length(after) >= " + str(length))
               .select("kmer", "around", "back", F.expr(
                   f"xxhash64(substring(concat(before, after), octet_length(before) - back + 1, {length}))").alias("window")).distinct())
    twice = windows.groupBy("kmer", "back", "window").count().where("count > 1").drop("count")
    # A window says that `length` bytes repeat; together they reach as far as the repeats do.
    return (windows.join(twice, ["kmer", "back", "window"]).groupBy("kmer", "around")
            .agg(F.max("back").cast("long").alias("back"), (F.lit(length) - F.min("back")).cast("long").alias("ahead")))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``(key, spans)``: where the ``text`` of ``docs`` repeats, for each ``key`` that repeats at all.

    ``docs`` has the columns ``id, key, text``. ``spans`` are (start, end) pairs
    in bytes that may overlap; their union is every byte covered by a passage of
    ``length`` bytes that also starts elsewhere, in the same text or another.

    Anchors are computed twice, once to count k-mers and once to keep those that
    repeat: that costs less than storing them all. The texts are joined with the
    same columns here and by the caller, so Spark shuffles them once.
    """
    before = length - kmer_size(length)
    found = docs.select("key", "text").mapInArrow(_anchor_rows(length), "key long, place int, kmer long, around long")
    twice = stored(found.groupBy("kmer").count().where("count > 1").select("kmer"), "repeated-kmers")
    shared = stored(found.join(twice, "kmer", "left_semi"), "shared-anchors")
    kinds = shared.groupBy("kmer", "around").agg(F.count("*").alias("copies"), F.min(F.struct("key", "place")).alias("at"))
    kinds = stored(kinds.select("kmer", "around", "copies", "at.*"), "surroundings")
    # Stored, so that Spark can split the join of a k-mer with many surroundings.
    several = stored(kinds.groupBy("kmer").agg(F.count("*").alias("kinds")).where("kinds > 1"), "several-surroundings")

    def suffixes(kmers: DataFrame) -> DataFrame:
        wanted = (kinds.join(kmers.select("kmer"), "kmer").groupBy("key")
                  .agg(F.collect_list(F.struct("place", "kmer", "around")).alias("anchors")))
        return docs.join(wanted, "key").select("id", "text", "anchors").mapInArrow(
            _surroundings(before, length), "kmer long, around long, before binary, after binary")

    array = suffixes(several.where(f"kinds <= {GROUP}")).repartition("kmer").sortWithinPartitions("kmer", "after")
    reach = array.mapInArrow(_scan(length), "kmer long, around long, back long, ahead long")
    crowded = several.where(f"kinds > {GROUP}")
    if not crowded.isEmpty():
        reach = reach.unionByName(_by_window(suffixes(crowded), before, length))
    whole = kinds.where("copies > 1").select(
        "kmer", "around", F.lit(before).cast("long").alias("back"), F.lit(length).cast("long").alias("ahead"))
    # Extents found in both ways only add spans within others; without a grouping here Spark can split hot surroundings.
    return (shared.join(whole.unionByName(reach), ["kmer", "around"]).groupBy("key")
            .agg(F.collect_list(F.struct((F.col("place") - F.col("back")).alias("start"),
                                         (F.col("place") + F.col("ahead")).alias("end"))).alias("spans")))


def merged(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """The union of spans, clipped to ``size`` bytes, as maximal runs in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((max(0, s["start"]), min(size, s["end"])) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        elif start < end:
            out.append((start, end))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist()):
            runs = merged(spans, len(text))
            kept = b"".join(text[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(text)]))
            rows.append((len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds))],
                                         names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row of ``docs``.

    Removes each byte covered by a ``length``-byte passage that also starts
    anywhere else, same text included; passages are judged on the input and
    never cross texts. ``kept`` holds the remaining bytes (possibly broken
    characters at the cuts). A NULL text is empty. Ids are whole numbers of one
    text each; texts without an id take part too, and of a repeated row all
    copies repeat each other. Other columns are ignored.
    """
    text = docs[text_col]
    rows = docs.select(docs[id_col].cast("long").alias("id"), text.alias("text"))
    # Texts without an id go by a hash of the text, below all natural ids.
    rows = rows.withColumn("key", F.coalesce("id", F.xxhash64("text").bitwiseOR(F.lit(-2 ** 63))))
    spans = repeated_spans(rows, length)
    out = (rows.join(spans, "key", "left").select("id", "text", "spans")
           .mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
    return out.withColumnRenamed("id", id_col)
