"""How far the sources of each language differ in their words, and by which words.

The terms that a language keeps are sorted, cut into ranges of bounded size and
built into one minimal acyclic transducer for each range. All texts then stream
through these transducers, which turn terms into lexicographic ordinals. The
recounted occurrences are added up, compared and ranked by ordinal; only the
terms of the result are turned back into text.

Shares are whole numbers, so results do not depend on the order of additions:
``p = 1 + floor(SCALE * (count + 1) / (all counts + number of terms))``. The
divergence of ``p`` from ``q`` is ``floor((p - q) ** 2 / q)``.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cablescope.llm.text import as_bytes, small
from cablescope.llm.transducer import COLUMNS, Transducer
from cablescope.session import stored

SCALE = 1_000_000_000
#: Terms counted in a task before it passes them on; terms in a transducer; counted terms that one task looks up.
HELD, RANGE, LOAD = 400_000, 250_000, 2_000_000
#: Counted terms in a row, few enough for readers that take in thousands of rows at once.
PIECE = 1000
#: Terms and sources on either side of one block of the comparison of sources.
WIDE, TILE = 16_384, 64
#: Lower-cases A-Z and turns all other ASCII characters but a-z into spaces.
LETTERS = bytes(b | 32 if chr(b).isalpha() else b if b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, A-Z in lower case."""
    return text.translate(LETTERS).split()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, list[bytes]]]:
    for batch in small(batches):
        yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), map(terms_of, as_bytes(batch.column(2))))


def _strings(terms: list[bytes]) -> pa.Array:
    return pa.array(terms, pa.binary()).cast(pa.string())


def kept_terms(rows: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, term)``: the terms in at least ``min_docs`` documents of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def out() -> Iterator[pa.RecordBatch]:
            for lang, counter in seen.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(counter)), _strings(list(counter)), pa.array(counter.values(), pa.int64())],
                    names=["lang", "term", "n"])
            seen.clear()

        for lang, _, terms in _texts(batches):
            seen[lang].update(set(terms))
            if sum(map(len, seen.values())) > HELD:
                yield from out()
        yield from out()

    found = rows.mapInArrow(run, "lang string, term string, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= min_docs).select("lang", "term")


def transducers(kept: DataFrame) -> DataFrame:
    """``(lang, first, size)`` and a transducer for each range of at most ``RANGE`` sorted terms of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, held = None, []

        def out() -> Iterator[pa.RecordBatch]:
            if held:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), _strings(held[:1]), pa.array([len(held)]), *Transducer.build(held).columns()],
                    names=["lang", "first", "size", "arcs", "targets", "skips", "ends"])

        for batch in batches:
            for own, term in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                if own != lang or len(held) == RANGE:
                    yield from out()
                    lang, held = own, []
                held.append(term)
        yield from out()

    parts = max(1, kept.count() // RANGE * 2)
    ordered = kept.repartitionByRange(parts, "lang", "term").sortWithinPartitions("lang", "term")
    return ordered.mapInArrow(run, f"lang string, first string, size long, {COLUMNS}")


def numbered_ranges(vocabulary: DataFrame) -> DataFrame:
    """``(lang, first, range, below)``: the ranges in order and the terms of the language that sort before each."""
    order = Window.orderBy("lang", "first")
    below = F.sum("size").over(Window.partitionBy("lang").orderBy("first")) - F.col("size")
    return vocabulary.select("lang", "first", F.row_number().over(order).alias("range"), below.alias("below"))


def recounted(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(lang, source, range, ordinal, n)``: occurrences of kept terms, all texts streamed through the transducers.

    Each task counts the terms of its texts and deals them to the ranges. A
    range that many texts meet is looked up in several tasks.
    """
    ranges = numbered_ranges(vocabulary)
    starts: dict[str, list[tuple[bytes, int]]] = defaultdict(list)
    for lang, first, place, _ in ranges.orderBy("range").collect():  # one short row for up to RANGE terms
        starts[lang].append((first.encode(), place))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], Counter] = defaultdict(Counter)
        task = TaskContext.get().partitionId()

        def out() -> Iterator[pa.RecordBatch]:
            for (lang, source), counter in seen.items():
                terms = sorted(counter)
                cuts = [bisect_left(terms, first) for first, _ in starts[lang]] + [len(terms)]
                for (a, b), (_, place) in zip(pairwise(cuts), starts[lang]):
                    ends = np.append(np.arange(0, b - a, PIECE), b - a)
                    counts = pa.array([counter[x] for x in terms[a:b]], pa.int64())
                    n = len(ends) - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pa.scalar(place, pa.int32()), n), pa.repeat(task, n), pa.repeat(source, n),
                         *(pa.ListArray.from_arrays(ends, x) for x in (_strings(terms[a:b]), counts))],
                        names=["range", "task", "source", "terms", "counts"])
            seen.clear()

        for lang, source, terms in _texts(batches):
            if lang in starts:
                seen[lang, source].update(terms)
                if sum(map(len, seen.values())) > HELD:
                    yield from out()
        yield from out()

    dealt = stored(rows.mapInArrow(
        deal, "range int, task long, source string, terms array<string>, counts array<long>"), "dealt-terms")
    loads = dealt.groupBy("range").agg(F.ceil(F.sum(F.size("counts")) / LOAD).alias("parts"))
    machines = (vocabulary.join(ranges, ["lang", "first"]).join(loads, "range")
                .withColumn("part", F.explode(F.expr("sequence(1, parts)"))).drop("parts"))
    texts = dealt.join(loads, "range").withColumn("part", F.expr("1 + pmod(xxhash64(task, source), parts)")).drop("parts")

    def count(machine: pa.Table, texts: pa.Table) -> pa.Table:
        own = {name: machine.column(name)[0] for name in machine.column_names}
        source, terms = texts.column("source").combine_chunks().dictionary_encode(), texts.column("terms").combine_chunks()
        ordinal, size = Transducer.of(own).ordinals(terms.flatten()), own["size"].as_py()
        known = ordinal >= 0
        cell = np.repeat(source.indices.to_numpy().astype(np.int64) * size, terms.value_lengths()) + ordinal
        cell, place = np.unique(cell[known], return_inverse=True)
        n = np.zeros(len(cell), np.int64)
        np.add.at(n, place, texts.column("counts").combine_chunks().flatten().to_numpy()[known])
        return pa.table({
            "lang": pa.repeat(own["lang"], len(cell)), "source": source.dictionary.take(pa.array(cell // size)),
            "range": pa.repeat(own["range"], len(cell)), "ordinal": cell % size + own["below"].as_py(), "n": n})

    key = ["range", "part"]
    found = (machines.groupBy(*key).cogroup(texts.groupBy(*key))
             .applyInArrow(count, "lang string, source string, range int, ordinal long, n long"))
    return found.groupBy("lang", "source", "range", "ordinal").agg(F.sum("n").alias("n"))


def _share(count: str, total: str) -> Column:
    """``p`` of a term with ``count`` occurrences; the product needs more than 64 bits."""
    return F.expr(f"1 + ({SCALE}BD * ({count} + 1)) div greatest({total} + size, 1L)")


def _ranked(found: DataFrame, part: str, tie: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)
    return found.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part))


def named(found: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``found`` with the term of each ordinal as ``item``."""
    asked = found.groupBy("range").agg(F.collect_set("ordinal").alias("asked"))  # at most RANGE for each transducer
    machines = vocabulary.join(numbered_ranges(vocabulary), ["lang", "first"]).join(asked, "range")

    def run(machine: pa.Table) -> pa.Table:
        own = {name: machine.column(name)[0] for name in machine.column_names}
        known, ordinals = Transducer.of(own), own["asked"].values
        terms = [known.term(x - own["below"].as_py()) for x in ordinals.to_pylist()]
        return pa.table({"range": pa.repeat(own["range"], len(terms)), "ordinal": ordinals, "item": _strings(terms)})

    names = machines.groupBy("range").applyInArrow(run, "range int, ordinal long, item string")
    return found.join(names, ["range", "ordinal"])


def compared(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the divergence of each source from each other one of its language.

    The shares form a matrix of sources and terms. It is compared block by
    block: up to ``WIDE`` terms of about ``TILE`` sources against as many.
    """
    cells = (shares.groupBy("lang", "source", F.expr(f"ordinal div {WIDE}").alias("block"))
             .agg(F.collect_list(F.struct((F.col("ordinal") % WIDE).alias("at"), "p")).alias("cells")))
    tiles = groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    blocks = (groups.withColumn("block", F.explode(F.expr(f"sequence(0L, greatest(size - 1, 0L) div {WIDE})")))
              .join(cells, ["lang", "source", "block"], "left").join(tiles, "lang")
              .withColumn("width", F.expr(f"least({WIDE}, size - block * {WIDE})"))
              .withColumn("own", F.expr("1 + pmod(xxhash64(source), tiles)"))
              .withColumn("met", F.explode(F.expr("sequence(1, tiles)"))))

    def matrix(rows: pa.Table) -> np.ndarray:
        out = np.repeat(rows.column("absent").to_numpy()[:, None], rows.column("width")[0].as_py(), axis=1)
        cells = rows.column("cells").combine_chunks()
        found = cells.flatten()
        source = np.repeat(np.arange(len(cells)), np.nan_to_num(cells.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
        out[source, found.field("at").to_numpy()] = found.field("p").to_numpy()
        return out

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            return pa.table({"lang": [], "source": [], "item": [], "value": []}, schema)
        p, q = matrix(a), matrix(b)
        value = np.concatenate([((row - q) ** 2 // q).sum(1) for row in p])
        return pa.table({
            "lang": pa.repeat(a.column("lang")[0], len(value)),
            "source": a.column("source").take(pa.array(np.repeat(np.arange(len(p)), len(q)))),
            "item": b.column("source").take(pa.array(np.tile(np.arange(len(q)), len(p)))), "value": value})

    schema = pa.schema({"lang": pa.string(), "source": pa.string(), "item": pa.string(), "value": pa.int64()})
    others = blocks.toDF(*blocks.columns)
    found = (blocks.groupBy("lang", "block", "own", "met").cogroup(others.groupBy("lang", "block", "met", "own"))
             .applyInArrow(compare, "lang string, source string, item string, value long"))
    return found.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
               min_docs: int = 3, top: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` has a row for each other source of the language: the sum of
    the divergences over all kept terms, 0 if the language keeps none. Part
    ``term`` has the ``top`` terms that a source uses more than its language
    does. Ranks start at 1 with the largest value; equal values follow the
    UTF-8 order of the items. NULL languages, sources and texts count as empty
    ones, repeated rows as documents of their own. Other columns are ignored.
    """
    rows = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(docs[source_col].cast("string"), F.lit("")).alias("source"), docs[text_col].alias("text"))
    vocabulary = stored(transducers(stored(kept_terms(rows, min_docs), "kept-terms")), "transducers")
    counts = stored(recounted(rows, vocabulary), "term-counts")
    sizes = vocabulary.groupBy("lang").agg(F.sum("size").alias("size"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .fillna(0, ["total", "size"]).withColumn("absent", _share("0L", "total")))
    groups = stored(groups, "source-totals")
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "range", "ordinal", _share("n", "total").alias("p"))
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("size").alias("size"))
    usual = (counts.groupBy("lang", "range", "ordinal").agg(F.sum("n").alias("n")).join(whole, "lang")
             .select("lang", "range", "ordinal", _share("n", "total").alias("q")))
    above = shares.join(usual, ["lang", "range", "ordinal"]).where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q"))
    terms = stored(_ranked(above, "term", "ordinal").where(F.col("rank") <= top), "top-terms")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (_ranked(compared(groups, shares), "pair", "item").select(*columns)
            .unionByName(named(terms, vocabulary).select(*columns)))
