"""SentencePiece encoding and decoding on the `tokenizers` library.

The model file is parsed here (its protobuf wire format) and its normaliser,
white-space marker, scores and byte fallback are rebuilt as a `tokenizers`
model. Texts are cut before runs of spaces, which no piece of the vocabulary
reaches across; each worker encodes pieces it has not met before in one
multithreaded batch and compares them with the `sentencepiece` library, so
parity is checked for every text without encoding it twice.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablescope.llm.text import as_bytes, small

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
#: Texts are encoded in slices of about this many bytes; a worker forgets its pieces beyond ``KEPT``.
SLICE_BYTES, KEPT = 1 << 18, 250_000
#: Threads that encode a batch; each keeps memory of its own.
THREADS = 2


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) pairs of one protobuf message; varints as int, the rest as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at:at + size]
        at += size


@dataclass
class SentencePieceModel:
    """What a model file says: pieces with score and kind, and how text is normalised."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True
    escape_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> SentencePieceModel:
        model = cls()
        for number, value in fields(data):
            if number == 1:
                x = dict(fields(value))
                model.pieces.append((x[1].decode(), struct.unpack("<f", x.get(2, bytes(4)))[0], x.get(3, NORMAL)))
            elif number == 2:
                x = dict(fields(value))
                model.kind, model.byte_fallback = x.get(3, UNIGRAM), bool(x.get(35, 0))
            elif number == 3:
                x = dict(fields(value))
                model.charsmap, model.dummy_prefix = x.get(2, b""), bool(x.get(3, 1))
                model.squeeze_spaces, model.escape_spaces = bool(x.get(4, 1)), bool(x.get(5, 1))
        if model.kind not in (UNIGRAM, BPE) or not model.escape_spaces:
            raise ValueError("only unigram and BPE models with escaped spaces can be rebuilt")
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece, _, kind in model.pieces if kind in (NORMAL, USER)):
            raise ValueError("the vocabulary has pieces that reach across words")
        return model

    def tokenizer(self):
        """The `tokenizers` model; it expects text after ``normalise``."""
        from tokenizers import Tokenizer, models

        # Control pieces can't come from text: a name with a NUL keeps them out of reach.
        names = [p if kind in (NORMAL, USER, BYTE, UNKNOWN) else f"\0{p}" for p, _, kind in self.pieces]
        unknown = next((k for k, x in enumerate(self.pieces) if x[2] == UNKNOWN), None)
        if self.kind == UNIGRAM:
            vocab = [(name, score) for name, (_, score, _) in zip(names, self.pieces)]
            return Tokenizer(models.Unigram(vocab, unknown, self.byte_fallback))
        ids = {name: k for k, name in enumerate(names)}
        score = {p: s for p, s, kind in self.pieces if kind in (NORMAL, USER)}
        merges = [(-score[p], p[:k], p[k:]) for p in score for k in range(1, len(p))
                  if p[:k] in score and p[k:] in score]
        merges.sort(key=lambda m: (m[0], ids[m[1]], ids[m[2]]))
        return Tokenizer(models.BPE(ids, [m[1:] for m in merges], unk_token=self.pieces[unknown][0],
                                    fuse_unk=True, byte_fallback=self.byte_fallback))

    def normaliser(self):
        """Character rules of the model, or None for none."""
        from tokenizers import normalizers

        return normalizers.Precompiled(self.charsmap) if self.charsmap else None


class Codec:
    """Encodes and decodes texts with one model; remembers the ids of pieces."""

    def __init__(self, data: bytes) -> None:
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        import sentencepiece

        self.model = SentencePieceModel.parse(data)
        self.tokenizer, self.rules = self.model.tokenizer(), self.model.normaliser()
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.at: dict[str, int] = {}
        self.forget()
        self.text_of = [self._bytes_of(*x) for x in self.model.pieces]

    def forget(self) -> None:
        self.at.clear()
        self.ids, self.starts, self.same = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, bool)

    @staticmethod
    def _bytes_of(piece: str, _: float, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        if kind == UNKNOWN:
            return " ⁇ ".encode()
        return piece.replace(MARK, " ").encode() if kind in (NORMAL, USER) else b""

    def normalise(self, text: str) -> str:
        """The text as the model sees it, with spaces for markers."""
        if self.rules:
            text = self.rules.normalize_str(text)
        text = text.replace(MARK, " ")
        if self.model.squeeze_spaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        return " " + text if text and self.model.dummy_prefix else text

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces in one multithreaded batch and compare them with `sentencepiece`."""
        found = self.tokenizer.encode_batch_fast([p.replace(" ", MARK) for p in pieces], add_special_tokens=False)
        ids = [x.ids for x in found]
        # The reference adds the first space itself.
        cut = [p[1:] if self.model.dummy_prefix and p[0] == " " else p for p in pieces]
        told = self.reference.encode(cut, num_threads=1)
        whole = [not self.model.dummy_prefix or p[0] == " " and p != " " for p in pieces]
        same = [a == b or not w for a, b, w in zip(ids, told, whole)]
        self.at.update(zip(pieces, range(len(self.at), len(self.at) + len(pieces))))
        self.ids = np.concatenate([self.ids, np.array([i for x in ids for i in x], np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in ids], dtype=np.int64)])
        self.same = np.concatenate([self.same, np.array(same, bool)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the offsets of each text in them, and whether each text agrees with `sentencepiece`."""
        if len(self.at) > KEPT or len(self.ids) > 16 * KEPT:
            self.forget()
        split = [re.findall(" *[^ ]+| +$", self.normalise(text)) for text in texts]
        new = list({p: None for pieces in split for p in pieces if p not in self.at})
        if new:
            self.learn(new)
        n = np.array([len(x) for x in split], np.int64)
        at = np.fromiter((self.at[p] for pieces in split for p in pieces), np.int64, int(n.sum()))
        size = np.diff(self.starts)[at]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(self.starts[at] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        first = np.concatenate([[0], np.cumsum(n)])
        wrong = np.concatenate([[0], np.cumsum(~self.same[at])])
        return ids, np.concatenate([[0], ends])[first], wrong[first[1:]] == wrong[first[:-1]]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        text = b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text

    def restores(self, text: str, ids: list[int]) -> bool:
        """Whether decoding gives back the normalised text."""
        seen = self.normalise(text)
        return self.decode(ids) == (seen[1:] if self.model.dummy_prefix else seen)


_codecs: dict[int, Codec] = {}


def _codec(data: bytes) -> Codec:
    key = hash(data)
    if key not in _codecs:
        _codecs[key] = Codec(data)
    return _codecs[key]


def encode(docs: DataFrame, model_path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``ids``, ``n_tokens``, ``parity`` and ``restored`` for every row of ``docs``.

    ``ids`` equal those of the `sentencepiece` library without begin or end
    tokens; ``parity`` says that every piece of the text was compared with it
    and agreed, ``restored`` that decoding gives back the normalised text.
    A NULL or empty text has no ids, and both flags are true. Rows are neither
    dropped nor merged; columns not named are ignored, and a kept column named
    like one of the four is replaced by it.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # the size of a vocabulary
    keep = [c for c in keep if c.lower() not in ("ids", "n_tokens", "parity", "restored")]
    rows = docs.select(*[docs[c] for c in keep], docs[text_col].alias("__text"))
    schema = T.StructType([
        *rows.schema.fields[:-1], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType()),
        T.StructField("parity", T.BooleanType()), T.StructField("restored", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in small(batches, 200):
            texts, start, size = as_bytes(batch.column(batch.num_columns - 1)), 0, 0
            for k, text in enumerate(texts):
                size += len(text)
                if size < SLICE_BYTES and k < len(texts) - 1:
                    continue
                part = [t.decode("utf-8", "replace") for t in texts[start:k + 1]]
                ids, offsets, same = codec.encode(part)
                restored = [codec.restores(t, ids[a:b].tolist()) for t, a, b in zip(part, offsets, offsets[1:])]
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                kept = [batch.column(c).slice(start, len(part)) for c in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, lists, pa.array(np.diff(offsets)), pa.array(same), pa.array(restored, pa.bool_())],
                    names=schema.names)
                start, size = k + 1, 0
        # The worker may go on with other work: it gives back the memory of this one.
        batch = texts = part = kept = lists = ids = restored = None
        codec.forget()
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def decode(rows: DataFrame, model_path: str, ids_col: str = "ids", out_col: str = "text") -> DataFrame:
    """``rows`` with ``out_col``: the text of ``ids_col`` (NULL for NULL)."""
    with open(model_path, "rb") as f:
        model = rows.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("string")
    def text_of(ids):
        codec = _codec(model.value)
        return ids.map(lambda x: None if x is None else codec.decode(list(x)))

    return rows.withColumn(out_col, text_of(ids_col))
