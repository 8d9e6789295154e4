"""Secrets in texts, and credentials whose parts only give themselves away together.

Some parts are secrets by their form alone: a password setting, an access key
id, a long hexadecimal string. Others are weak: a login, a bare random key or a
server address also stand in harmless text. A credential has an identifier and
a secret, and often an endpoint. Weak parts are therefore reported only if the
parts that complement them begin nearby in the same block of text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablescope.llm.text import as_bytes, small
from cablescope.session import stored

#: Base kinds: role, pattern, group whose length counts, shortest length.
BASE = {
    "assign": ("secret", re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    "access": ("identifier", re.compile(rb"AKIA[A-Z0-9]+"), 0, 16),
    "hex": ("secret", re.compile(rb"[0-9a-f]{32,}"), 0, 32),
}
#: Weak kinds, in the same form.
WEAK = {
    "login": ("identifier", re.compile(rb"""\b(?i:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._+-]+)"""), 1, 3),
    "key": ("secret", re.compile(rb"(?<![A-Za-z0-9+/=])(?=[A-Za-z0-9+/]{0,39}[0-9])(?=[A-Za-z0-9+/]{0,39}[A-Z])(?=[A-Za-z0-9+/]{0,39}[a-z])"
                                 rb"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"), 0, 40),
    "endpoint": ("endpoint", re.compile(rb"""(?:https?|ftps?|s3|gs|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+"""), 0, 10),
}
#: What must begin near a weak part of each role.
COMPLEMENTS = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}
BLANK_LINE = re.compile(rb"\n[ \t\r]*\n")
SPAN = "start long, rank int, kind string, end long"


def _matches(text: bytes, kinds: dict[str, tuple]) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, role)`` in bytes."""
    return [(*m.span(), kind, role) for kind, (role, pattern, group, least) in kinds.items()
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def spans_of(text: bytes) -> tuple[list[dict], list[dict]]:
    """The base spans of a text, and all its parts if some are weak and complemented at all; places in code points."""
    base = _matches(text, BASE)
    weak = [x for x in _matches(text, WEAK) if not any(x[0] < end and start < x[1] for start, end, _, _ in base)]
    if not base and not weak:
        return [], []
    later = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)  # bytes that begin no code point
    ranks = {kind: k for k, kind in enumerate((*BASE, *WEAK))}
    breaks = [m.start() for m in BLANK_LINE.finditer(text)]
    parts = [{"start": start - int(later[start]), "rank": ranks[kind], "kind": kind, "end": end - int(later[end - 1]),
              "role": role, "scope": int(np.searchsorted(breaks, start))} for start, end, kind, role in sorted(base + weak)]
    found = [x for x in parts if x["kind"] in BASE]
    return found, parts if weak and len({x["role"] for x in parts}) > 1 else []


def linked(parts: DataFrame, reach: int) -> DataFrame:
    """The weak ``parts`` that all their complements begin within ``reach`` of, in the same row and scope.

    The text is cut into bins as long as ``reach``. A part looks into its own
    bin and the two beside it, where the first and the last start of each role
    tell all it needs, however many parts a bin holds.
    """
    place = ["row", "scope", "bin"]
    parts = parts.withColumn("bin", F.floor(F.col("start") / reach))
    near = parts.groupBy(*place, F.col("role").alias("met")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    weak = parts.where(F.col("kind").isin(*WEAK)).withColumn("bin", F.explode(F.expr("array(bin - 1, bin, bin + 1)")))
    needed = F.create_map(*[F.lit(x) for role, others in COMPLEMENTS.items() for x in (role, len(others))])
    return (weak.join(near, place).where((F.col("last") >= F.col("start") - reach) & (F.col("first") <= F.col("start") + reach))
            .groupBy("row", "start", "rank", "kind", "end", "role")
            .agg(F.count_distinct(F.when(_complements(), F.col("met"))).alias("n")).where(F.col("n") == needed[F.col("role")]))


def _complements() -> F.Column:
    pairs = [f"{role} {other}" for role, others in COMPLEMENTS.items() for other in others]
    return F.concat_ws(" ", "role", "met").isin(*pairs)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 400) -> DataFrame:
    """``(id, base, spans)`` for every row of ``docs``.

    ``base`` has the parts that are secrets by their form, ``spans`` the weak
    parts of credentials as well. Both are ordered by start, then kind, and hold
    ``(start, rank, kind, end)``: places in code points, the end exclusive. Weak
    parts inside a base span are no parts of their own. A NULL text is empty;
    repeated rows and NULL ids are kept as they are. Other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for batch in small(batches):
            base, parts = zip(*map(spans_of, as_bytes(batch.column(1))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(first, first + len(base)), pa.int64()), batch.column(0), pa.array(base, pa.list_(span)),
                 pa.array(parts, pa.list_(part))], names=["row", "id", "base", "parts"])
            first += len(base)

    fields = [("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]
    span, part = pa.struct(fields), pa.struct([*fields, ("role", pa.string()), ("scope", pa.int64())])
    span_type = "array<struct<start: long, rank: int, kind: string, end: long"
    found = stored(rows.mapInArrow(
        run, f"row long, id {rows.schema['id'].dataType.simpleString()}, base {span_type}>>, "
             f"parts {span_type}, role: string, scope: long>>"), "secret-spans")
    parts = found.select("row", F.explode("parts").alias("part")).select("row", "part.*")
    added = linked(parts, reach).groupBy("row").agg(F.collect_list(F.struct("start", "rank", "kind", "end")).alias("added"))
    spans = F.sort_array(F.concat("base", F.coalesce("added", F.expr(f"cast(array() AS {span_type}>>)"))))
    return found.join(added, "row", "left").select(F.col("id").alias(id_col), "base", spans.alias("spans"))
