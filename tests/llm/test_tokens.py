"""Token counts and SentencePiece ids against the libraries' own calls on whole texts."""

from __future__ import annotations

import os

import pytest

from cablescope.llm import sentencepiece_codec, token_counts

# Made-up texts with odd white space, marks, special strings and broken words.
TEXTS = [None, "", " ", "Hello, WORLD's  end", "á ́b c d", "x<|endoftext|>y <|startoftext|>",
         "日本語 テキスト 🙂🙂", "tab\tand\nline\r\nend \x1c\x85 z", "<s> </s> <unk> <0x41> ▁▁ a▁b", "  two  spaces  ",
         "n" * 70_000, "word " * 30_000, "\0 nul", "ΌΣΟΣ ΑΣ", "it's 12345 ...!!! --- 'll"]


def frame(spark):
    rows = [(k, t, k * 1.5, "x") for k, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, None), (None, "no id", 0.0, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens double, id string")


def test_token_counts_match_whole_texts(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    got = token_counts.token_counts(frame(spark), path, limit=20_000).collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        n = len(plain.encode(text, add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 20_000), repr(text[:30])
    assert token_counts.token_counts(frame(spark).limit(0), path).count() == 0


def test_vocabularies_with_tokens_for_white_space_are_refused(spark):
    df = spark.createDataFrame([(1, "one  two")], "doc_id long, text string")
    with pytest.raises(ValueError, match="white space"):
        token_counts.token_counts(df, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_sentencepiece_ids_match_and_decode(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    coded = sentencepiece_codec.encode(frame(spark), path, keep=("doc_id", "n_tokens"))
    got = sentencepiece_codec.decode(coded, path).collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.ids == plain.encode(text) and r.n_tokens == len(r.ids), repr(text[:30])
        assert r.parity and r.restored and r.text == plain.decode(r.ids) == text.replace("▁", " ")
    assert sentencepiece_codec.encode(frame(spark).limit(0), path).count() == 0


def varint(n):
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def message(*items):
    """A protobuf message of (number, value) pairs: int, float or bytes."""
    import struct

    out = b""
    for number, value in items:
        if isinstance(value, int):
            out += varint(number << 3) + varint(value)
        elif isinstance(value, float):
            out += varint(number << 3 | 5) + struct.pack("<f", value)
        else:
            out += varint(number << 3 | 2) + varint(len(value)) + value
    return out


@pytest.mark.parametrize("squeeze", [0, 1])
def test_unigram_model_with_byte_fallback(squeeze):
    # A made-up vocabulary: unknown, controls, all bytes, then scored pieces.
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    pieces += [(p, -float(k + 2), 1) for k, p in enumerate(["▁the", "▁", "at", "▁c", "t", "h", "e", "a", "c", "▁cat", "s", "<", ">"])]
    data = message(*[(1, message((1, p.encode()), (2, s), (3, t))) for p, s, t in pieces],
                   (2, message((3, 1), (35, 1))), (3, message((1, b"identity"), (3, 1), (4, squeeze), (5, 1))))
    codec = sentencepiece_codec.Codec(data)
    texts = ["the cat", "that <s> é  chat", "", "  the  ", "ccc zq"]
    ids, offsets, same = codec.encode(texts)
    assert same.all()
    for k, text in enumerate(texts):
        found = ids[offsets[k]:offsets[k + 1]].tolist()
        assert found == codec.reference.encode(text), text
        assert codec.restores(text, found)
