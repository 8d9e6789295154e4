"""SimHash and embedding near-duplicates against brute force. All texts and vectors are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from cablescope.llm import embedding_dedup, simhash


def components(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_all_pairs(spark):
    rng = random.Random(3)
    words = ["Ärger", "x y", "LOW", "low", "a", "b,", "é"] + [f"w{k}" for k in range(400)]
    texts = [None, "", " \n\t", "one", "One two", "one  two\nthree", "\x1c", "long " * 90_000]
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.randrange(1, 700))]
        for _ in range(rng.randrange(1, 5)):
            copy = list(base)
            if rng.random() < 0.6:
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(k, t, 1) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    prints = {k: plain_fingerprint(t) for k, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert len(links) > 60
    want = components(prints, links)
    assert {k: (r.fingerprint, r.component_id) for k, r in got.items()} == {
        k: (f"{p:016x}", want[k]) for k, p in prints.items()}
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_close_fingerprints_in_split_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 3)
    rng = random.Random(4)
    values = {0, -1, 1, 3, 7, -2, 2 ** 63 - 1, -2 ** 63}
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(4):
            values.add(x - (1 << 64) if x >= 1 << 63 else x)
            x ^= 1 << rng.randrange(64)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for segments in (4, 8):
        found = [tuple(r) for r in simhash.close_pairs(df, 2, segments).collect()]
        links = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2]
        assert components(values, found) == components(values, links)


def test_every_two_bit_difference_links(spark):
    rng = random.Random(7)
    signed = lambda x: x - (1 << 64) if x >= 1 << 63 else x
    near = [(a, b) for a in range(64) for b in range(a)]
    far = [(63, 62, 61), (63, 62, 0), (63, 1, 0), (62, 61, 60), (2, 1, 0)]
    values, want = [], set()
    for bits in near + far:
        x = rng.getrandbits(64)
        pair = signed(x), signed(x ^ sum(1 << b for b in bits))
        values += pair
        if len(bits) == 2:
            want.add(frozenset(pair))
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    assert {frozenset(r) for r in simhash.close_pairs(df, 2).collect()} == want


def plain_links(rows, threshold):
    good = {}
    for k, v, label in rows:
        if v is not None and None not in v and np.isfinite(v).all() and any(v) and label is not None:
            x = np.array(v, dtype=np.float64)
            good[k] = (x / np.linalg.norm(x), label)
    return [(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1]
            and len(good[a][0]) == len(good[b][0]) and good[a][0] @ good[b][0] >= threshold]


@pytest.mark.parametrize("block", [7, 1500])
def test_embedding_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(2)
    rows = []
    for group in range(25):
        centre = rng.normal(size=24)
        for _ in range(rng.integers(1, 12)):
            v = centre + rng.normal(size=24) * rng.choice([0, 0.02, 0.1, 0.14, 0.3])
            rows.append((len(rows), (v * rng.choice([1, 3])).astype("f4").tolist(), int(group % 3)))
    rows += [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [None] * 24, 1),
             (904, rows[0][1], None), (905, rows[0][1], 0), (906, [1.0, 2.0], 0), (907, [2.0, 4.0], 0),
             (908, [float("inf")] * 24, 1), (909, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumnRenamed("x", "direction")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicates(df).collect()}
    links = plain_links(rows, 0.98)
    assert len(links) > 50
    want = components([r[0] for r in rows], links)
    assert got == {k: (sum(k in x for x in links), want[k], want[k] == k) for k in want}


def test_embeddings_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicates(df).count() == 0
