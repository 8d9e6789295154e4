"""Removal of repeated passages against a plain count of all windows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from cablescope.llm import repeated_passages


def plain(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def texts(seed, length):
    rng = random.Random(seed)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [word(rng.randrange(length - 3, 3 * length)) for _ in range(6)]
    out = [None, "", "a" * (3 * length), "ab" * length, word(length - 1)]
    for _ in range(40):
        parts = [rng.choice([word(rng.randrange(0, length)), rng.choice(shared), rng.choice(shared)[:rng.randrange(3 * length)]])
                 for _ in range(rng.randrange(1, 6))]
        out.append("".join(parts))
    return out + out[7:10]


@pytest.mark.parametrize("length, group", [(20, 4000), (50, 4000), (20, 2), (200, 4000)])
def test_removal_matches_counting_windows(spark, monkeypatch, length, group):
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    monkeypatch.setattr(repeated_passages, "CHUNK", 300)
    made = texts(length, length)
    rows = [(k, t, "x") for k, t in enumerate(made)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(df, length=length).collect()}
    want = plain(made, length)
    assert sum(w[1] > 0 for w in want) > 10
    for k, w in enumerate(want):
        r = got[k]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == w, (k, made[k])


def test_rows_without_id_and_empty_table(spark):
    long = "made up words " * 3 + "end"
    df = spark.createDataFrame([(None, long), (None, "other text of some size"), (1, long), (2, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeated_passages.remove_repeats(df, length=20).collect())
    assert got == [(0, 23, 0), (0, 45, 45), (1, 45, 45), (2, 0, 0)]
    assert repeated_passages.remove_repeats(df.limit(0)).count() == 0
