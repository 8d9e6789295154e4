"""Ranked lexical search with a sharded inverted index and Block-Max MaxScore.

The index is cut into shards of documents. A shard holds one row for each of
its terms: postings in compressed blocks, with the first document and the
largest impact of each block outside. An impact is what one unit of a term's
weight adds to a document's score.

A query meets its lists from the largest bound down. Once the lists left can't
lift a new document over the k-th best score so far, they are non-essential:
they are read only for documents already found, and only those of their blocks
that hold a document whose block maxima could still carry it into the result.
The best of all shards are then merged.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablescope.llm.text import as_bytes, small
from cablescope.session import stored

#: Bytes of text in a shard; postings in a block; queries that one task answers at once.
SHARD, BLOCK, QUERIES = 1 << 24, 128, 500
#: Lower-cases A-Z and turns all other ASCII characters but a-z and 0-9 into spaces.
ALNUM = bytes(b | 32 if chr(b).isalpha() else b if chr(b).isdigit() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(ALNUM).split()


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 to 2^31 in as few bytes of seven bits as they need, and where each begins (and the last ends)."""
    sizes = sum(((values >> 7 * k > 0).astype(np.uint8) for k in range(1, 5)), np.ones(len(values), np.uint8))
    starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    out = np.zeros(starts[-1], np.uint8)
    for k in range(sizes.max(initial=0)):
        more = np.flatnonzero(sizes > k)
        out[starts[more] + k] = values[more] >> 7 * k & 127 | (sizes[more] > k + 1) << 7
    return out, starts


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers that ``packed`` wrote."""
    last = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], last[:-1] + 1])[:len(last)]
    place = np.arange(len(data)) - np.repeat(starts, last - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts) if len(data) else np.zeros(0, np.int64)


def _counted(docs: DataFrame) -> tuple[int, int]:
    """Documents with a term, and terms of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 5000):
            sizes = [len(terms_of(text)) for text in as_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array([sum(map(bool, sizes))]), pa.array([sum(sizes)])], names=["n", "terms"])

    found = docs.select("text").mapInArrow(run, "n long, terms long").agg(F.sum("n"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


def _posted(doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int) -> list[pa.Array]:
    """For each term its number of documents and the first documents, largest impacts and bytes of its blocks."""
    order = np.argsort(term.astype(np.int64) * (int(doc.max(initial=0)) + 1) + doc)
    doc, impact, sizes = doc[order], impact[order], np.bincount(term, minlength=n_terms)
    first = np.flatnonzero((np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) % BLOCK == 0)
    gaps = np.diff(doc, prepend=0)
    gaps[first] = 0
    data, starts = packed(np.stack([gaps, impact], 1).ravel())
    cuts = np.append(starts[2 * first], len(data)).astype(np.int32)
    blocks = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    most = np.maximum.reduceat(impact, first) if len(first) else impact
    lists = pa.array(np.concatenate([[0], np.cumsum(-(-sizes // BLOCK))]), pa.int32())
    return [pa.array(sizes), *(pa.ListArray.from_arrays(lists, x) for x in (pa.array(doc[first], pa.int64()), pa.array(most, pa.int64()), blocks))]


@dataclass(frozen=True)
class Index:
    """``postings`` has a row for each term of a shard of ``size`` documents, ``shards`` the ids of those documents."""

    postings: DataFrame
    shards: DataFrame
    documents: int


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """An index of whole texts in the shared work folder, built without a shuffle.

    Documents without a term, NULL texts included, are never found. Repeated
    rows are documents of their own.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    documents, words = _counted(rows)
    kind = rows.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, ids, found, terms = TaskContext.get().partitionId() << 32, 0, [], [], {}

        def out() -> Iterator[pa.RecordBatch]:
            own = pa.concat_arrays(ids)
            order = pc.sort_indices(own)  # equal scores are ranked by id
            place = np.argsort(order.to_numpy()).astype(np.int32)
            doc = np.repeat(place, [len(n) for _, n in found])
            term, impact = (np.concatenate(x) for x in zip(*found))
            posted = _posted(doc, term, impact, len(terms))
            names = pa.array(list(terms), pa.binary()).cast(pa.string())
            number = pa.array([shard], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(number[0], len(terms)), pa.repeat(len(own), len(terms)), names, *posted, pa.nulls(len(terms), pa.list_(own.type))], names=columns)
            yield pa.RecordBatch.from_arrays(
                [number, pa.array([len(own)]), pa.nulls(1, pa.string()), *(pa.nulls(1, x.type) for x in posted),
                 pa.ListArray.from_arrays([0, len(own)], own.take(order))], names=columns)

        for batch in small(batches, 100):
            ids.append(batch.column(0))
            for text in as_bytes(batch.column(1)):
                counts = Counter(terms_of(text))
                n = counts.total()
                norm = 25 + 75 * n * documents // max(words, 1)
                tf = np.fromiter(counts.values(), np.int64, len(counts))
                found.append((np.fromiter((terms.setdefault(x, len(terms)) for x in counts), np.int32, len(counts)),
                              (1_000_000_000 * tf // (1000 * tf + 8 * norm)).astype(np.int32)))
                size += len(text)
            if size >= SHARD:
                yield from out()
                shard, size, ids, found, terms = shard + 1, 0, [], [], {}
        if ids:
            yield from out()

    columns = ["shard", "size", "term", "df", "firsts", "maxima", "blocks", "ids"]
    index = stored(rows.mapInArrow(run, "shard long, size long, term string, df long, firsts array<long>, maxima array<long>, "
                                        f"blocks array<binary>, ids array<{kind.simpleString()}>"), "lexical-index")
    return Index(index.where("term IS NOT NULL").drop("ids"), index.where("term IS NULL").select("shard", "ids"), documents)


class Postings:
    """The list of one term in one shard, with the weight of the term."""

    def __init__(self, weight: int, bound: int, firsts: np.ndarray, maxima: np.ndarray, blocks: pa.Array) -> None:
        self.weight, self.bound, self.firsts, self.maxima, self.blocks = weight, bound, firsts, maxima, blocks

    def read(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and gains of the wanted blocks."""
        blocks = self.blocks.take(pa.array(wanted))
        gap, impact = unpacked(np.frombuffer(b"".join(blocks.to_pylist()), np.uint8)).reshape(-1, 2).T
        doc = np.cumsum(gap)
        # Each block but the last of a list is full.
        start = np.arange(len(wanted)) * BLOCK
        return doc + np.repeat(self.firsts[wanted] - doc[start], np.diff(np.append(start, len(doc)))), self.weight * impact

    @cached_property
    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        return self.read(np.arange(len(self.firsts)))

    def block_of(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block that would hold each document, -1 for none, and the most it can gain there."""
        block = np.searchsorted(self.firsts, docs, "right") - 1
        return block, np.where(block < 0, 0, self.weight * self.maxima[block])


def best(lists: list[tuple[int, Postings]], k: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of ``size`` documents and their scores, for ``(times, postings)`` of a query's terms."""
    lists = sorted(lists, key=lambda x: -x[0] * x[1].bound)
    rest = np.cumsum([times * x.bound for times, x in lists][::-1])[::-1]
    score, least, essential = np.zeros(size, np.int64), 1, 0
    while essential < len(lists) and rest[essential] >= least:
        times, postings = lists[essential]
        docs, gain = postings.whole
        score[docs] += times * gain
        if size >= k:  # the scores so far can only grow
            least = max(least, int(np.partition(score, size - k)[size - k]))
        essential += 1
    docs = np.flatnonzero(score)
    total = score[docs]
    open_ = sum((times * x.block_of(docs)[1] for times, x in lists[essential:]), np.zeros(len(docs), np.int64))
    for times, postings in lists[essential:]:
        kept = total + open_ >= least
        docs, total, open_ = docs[kept], total[kept], open_[kept]
        block, most = postings.block_of(docs)
        open_ -= times * most
        wanted = np.unique(block[block >= 0])
        if len(wanted):
            found, gain = postings.read(wanted)
            at = np.minimum(np.searchsorted(found, docs), len(found) - 1)
            total += np.where(found[at] == docs, times * gain[at], 0)
    top = np.lexsort((docs, -total))[:k]
    top = top[total[top] > 0]
    return docs[top], total[top]


def _asked(queries: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``(part, query, item, term, times)``; ``query`` numbers the rows within a part of at most ``QUERIES``."""
    rows = queries.select(queries[item_col].alias("item"), queries[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in small(batches, QUERIES):
            found = [Counter(terms_of(text)) for text in as_bytes(batch.column(1))]
            place = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(part, pa.int64()), len(place)), pa.array(place), batch.column(0).take(pa.array(place)),
                 pa.array([term for x in found for term in x], pa.binary()).cast(pa.string()),
                 pa.array([n for x in found for n in x.values()], pa.int64())],
                names=["part", "query", "item", "term", "times"])
            part += 1

    kind = rows.schema["item"].dataType.simpleString()
    return rows.mapInArrow(run, f"part long, query long, item {kind}, term string, times long")


def search(index: Index, queries: DataFrame, item_col: str = "item_id", text_col: str = "text", k: int = 10) -> DataFrame:
    """``(item, rank, doc, score)``: the ``k`` best documents for the text of each row of ``queries``.

    A document scores ``weight * impact`` for each term of the query, repeats
    included, with ``weight = floor(1000 * ln((2 N + 2) / (2 df + 1)))`` and
    ``impact = floor(10^9 tf / (1000 tf + 8 m))``, ``m`` being 25 and 75 times the
    document's length in average lengths. Equal scores are ranked by id, NULL
    last. Documents that score 0 are left out, so a query without a known term
    has no row. Repeated queries are answered each.
    """
    asked = stored(_asked(queries, item_col, text_col), "lexical-queries")
    postings = index.postings.join(asked.select(F.col("term").alias("wanted")).distinct(), F.col("term") == F.col("wanted"), "left_semi")
    weight = F.floor(1000 * F.log((2.0 * index.documents + 2) / (2.0 * F.sum("df") + 1))).alias("weight")
    terms = (postings.select("term", "df", F.array_max("maxima").alias("most")).groupBy("term")
             .agg(weight, F.max("most").alias("most")))
    lists = (asked.groupBy("part", "term").agg(F.collect_list(F.struct("query", "times")).alias("asked"))
             .join(terms, "term").withColumn("bound", F.col("weight") * F.col("most")))

    def answer(found: pa.Table) -> pa.Table:
        rows = {name: found.column(name).combine_chunks() for name in found.column_names}
        size, queries = rows["size"][0].as_py(), defaultdict(list)
        for weight, bound, firsts, maxima, blocks, asked in zip(*(rows[x] for x in ("weight", "bound", "firsts", "maxima", "blocks", "asked"))):
            own = Postings(weight.as_py(), bound.as_py(), firsts.values.to_numpy(), maxima.values.to_numpy(), blocks.values)
            for ask in asked.as_py():
                queries[ask["query"]].append((ask["times"], own))
        tops = [(query, *best(lists, k, size)) for query, lists in queries.items()]
        n = [len(docs) for _, docs, _ in tops]
        return pa.table({
            "part": pa.repeat(rows["part"][0], sum(n)), "shard": pa.repeat(rows["shard"][0], sum(n)),
            "query": np.repeat([query for query, _, _ in tops], n), "place": np.concatenate([docs for _, docs, _ in tops]),
            "score": np.concatenate([score for _, _, score in tops])})

    found = (postings.join(lists, "term").groupBy("shard", "part")
             .applyInArrow(answer, "part long, shard long, query long, place long, score long"))
    order = Window.partitionBy("part", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = (found.join(index.shards, "shard").withColumn("doc", F.expr("ids[place]")).drop("ids")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return ranked.join(asked.select("part", "query", "item").distinct(), ["part", "query"]).select("item", "rank", "doc", "score")
