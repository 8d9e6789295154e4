"""Token counts of whole texts with a `tokenizers` vocabulary.

Texts are cut at ASCII white space, where no token, special string or
normalisation reaches across, so the count of a text is the sum over its
pieces. Pieces not met before by a worker are encoded in batches of about
``BATCH_BYTES`` and only their lengths are kept. A very long text is therefore
never encoded in one call unless it has no white space at all.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cablescope.llm.text import as_bytes

BATCH_BYTES = 1 << 20
#: Pieces longer than this are not remembered; the memory of a worker is emptied beyond ``KEPT`` pieces.
KEPT_BYTES, KEPT = 64, 2_000_000

_counters: dict[int, PieceCounter] = {}


class PieceCounter:
    """Counts tokens of pieces and remembers short ones."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, int] = {}

    def encode(self, pieces: list[bytes]) -> list[int]:
        """Token counts of ``pieces``, encoded in batches balanced by bytes."""
        out: list[int] = []
        batch: list[str] = []
        size = 0
        for k, piece in enumerate(pieces):
            batch.append(piece.decode("utf-8", "replace"))
            size += len(piece)
            if size >= BATCH_BYTES or k == len(pieces) - 1:
                out += map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))
                batch, size = [], 0
        return out

    def count(self, texts: list[bytes]) -> list[int]:
        """Token counts of whole texts."""
        if len(self.known) > KEPT:
            self.known.clear()
        known = self.known
        split = [text.split() for text in texts]
        new = list({piece for pieces in split for piece in pieces if piece not in known})
        lengths = dict(zip(new, self.encode(new)))
        known.update((piece, n) for piece, n in lengths.items() if len(piece) <= KEPT_BYTES)
        lengths = {piece: n for piece, n in lengths.items() if len(piece) > KEPT_BYTES}
        if not lengths:
            return [sum(map(known.__getitem__, pieces)) for pieces in split]
        return [sum(known[p] if p in known else lengths[p] for p in pieces) for pieces in split]


#: Texts in which white space would change the count if it carried tokens of its own.
_SPACED = ("one two", "one  two", " one", "one ", "one\ntwo", "one\n\n two", "\tone", "the end. The next", "1 000 x = y")


def check_boundaries(definition: str) -> None:
    """Raise if the tokens of a text are not those of its pieces between white space."""
    counter = PieceCounter(definition)
    for text in _SPACED:
        if counter.encode([text.encode()]) != counter.count([text.encode()]):
            raise ValueError(f"white space carries tokens in this vocabulary (as in {text!r}), so texts can't be counted in pieces")


def slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``BATCH_BYTES`` each."""
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= BATCH_BYTES:
            yield start, k + 1
            start, size = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    Tokens are those of the whole text without added special tokens,
    truncation or padding; special strings inside a text count as the
    vocabulary's own special tokens. A NULL or empty text has 0 tokens.
    Repeated rows and NULL ids are kept as they are; other columns are ignored.
    A vocabulary in which white space carries tokens raises ``ValueError``.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        text = f.read()
    check_boundaries(text)
    definition = docs.sparkSession.sparkContext.broadcast(text)  # the size of a vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _counters:
            _counters[key] = PieceCounter(definition.value)
        counter = _counters[key]
        for batch in batches:
            texts = as_bytes(batch.column(1))
            tokens = [n for a, b in slices(texts) for n in counter.count(texts[a:b])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())],
                names=["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
            .withColumnRenamed("id", id_col))
