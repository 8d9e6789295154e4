"""Lexical search against scoring every document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from cablescope.llm import lexical_search


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2 ** 21, 2 ** 31 - 1, 5, *range(300)])
    data, starts = lexical_search.packed(values)
    assert lexical_search.unpacked(data).tolist() == values.tolist()
    assert np.diff(starts)[:9].tolist() == [1, 1, 1, 2, 2, 3, 4, 5, 1]
    assert len(lexical_search.unpacked(lexical_search.packed(values[:0])[0])) == 0


def plain_search(docs, queries, k):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    cut = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower)))
    terms = [(i, cut(t)) for i, t in docs]
    n, words = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in terms:
            m = 25 + 75 * c.total() * n // max(words, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, times in cut(text).items() if c[t])
            if score:
                scores.append((-score, i is None, i))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores)[:k])]
    return out


def test_search_matches_scoring_all_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD", 10_000)
    monkeypatch.setattr(lexical_search, "QUERIES", 7)
    rng = random.Random(3)
    names = [f"{a}{k}" for k in range(60) for a in ("word", "Été", "日本")]
    text = lambda n: " ".join(names[min(int(rng.expovariate(.05)), len(names) - 1)] for _ in range(n))
    passages = [text(30) for _ in range(20)]
    docs = [(k, text(rng.randrange(80)) + rng.choice(["", "", ". " + rng.choice(passages)])) for k in range(900)]
    docs += [(k + 900, docs[k][1]) for k in range(100)] + docs[:4]  # ties and repeated rows
    docs += [(None, passages[0]), (2000, None), (2001, ""), (2002, "?!"), (2003, "one " * 70_000 + passages[1]), (-5, "rare word0")]
    queries = [(k, p.upper()) for k, p in enumerate(passages)] + [(50, None), (51, "unknown"), (52, "word0 word0 rare"), (3, passages[3])]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS term", "2 AS size").repartition(3)
    asked = spark.createDataFrame(queries, "item_id int, text string").selectExpr("*", "'x' AS term")
    index = lexical_search.build_index(df)
    assert index.shards.count() > 6
    for k in (1, 10):
        got = lexical_search.search(index, asked, k=k).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_search(docs, queries, k)))
    assert lexical_search.search(lexical_search.build_index(df.limit(0)), asked).count() == 0
    assert lexical_search.search(index, asked.limit(0)).count() == 0


def test_blocks_without_a_chance_stay_closed(monkeypatch):
    lists = []
    for weight, step, impact in ((1000, 100, 900), (10, 1, 500)):
        doc = np.arange(0, 100_000, step)
        _, firsts, maxima, blocks = lexical_search._posted(doc, np.zeros(len(doc), np.int64), np.where(doc < 5000, impact, 1), 1)
        lists.append((1, lexical_search.Postings(weight, weight * impact, firsts[0].values.to_numpy(), maxima[0].values.to_numpy(), blocks[0].values)))
    opened = []
    read = lexical_search.Postings.read
    monkeypatch.setattr(lexical_search.Postings, "read", lambda self, wanted: opened.append(len(wanted)) or read(self, wanted))
    docs, score = lexical_search.best(lists, 3, 100_000)
    assert docs.tolist() == [0, 100, 200] and score.tolist() == [905_000] * 3
    assert opened == [8, 39]  # the 8 blocks of the rare term, then 39 of the 782 of the frequent one
