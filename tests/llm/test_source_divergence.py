"""Vocabulary transducer and source divergence against plain versions. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from cablescope.llm import source_divergence
from cablescope.llm.transducer import Transducer


def test_transducer_gives_lexicographic_ordinals():
    rng = random.Random(1)
    for size in (0, 1, 3000):
        terms = sorted({"".join(rng.choice("abcé\U0001f600") for _ in range(rng.randrange(9))).encode() for _ in range(size)})
        machine = Transducer.build(terms)
        places = {term: k for k, term in enumerate(terms)}
        asked = terms + [term + b"a" for term in terms] + [term[:-1] for term in terms] + [b"", b"zz"]
        assert machine.ordinals(pa.array(asked, pa.binary())).tolist() == [places.get(term, -1) for term in asked]
        assert [machine.term(k) for k in range(len(terms))] == terms
    assert len(Transducer.build(sorted(a + b"ing" for a in (b"read", b"sing", b"walk"))).ends) == 14


def plain_divergence(rows, min_docs=3, top=200):
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    docs = [(a or "", s or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower))) for _, a, s, t, _ in rows]
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in docs:
        seen[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang in {lang for lang, _, _ in docs}:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        own = {s: {t: counts[a, s][t] for t in kept} for a, s in counts if a == lang}
        own[None] = {t: sum(c[t] for c in own.values()) for t in kept}
        share = {s: {t: 1 + 10 ** 9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for s, c in own.items()}
        for s in own.keys() - {None}:
            f = lambda t, o: (share[s][t] - share[o][t]) ** 2 // share[o][t]
            pairs = [(-sum(f(t, o) for t in kept), o.encode()) for o in own if o not in (s, None)]
            terms = [(-f(t, None), t.encode()) for t in kept if own[s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


def test_divergence_matches_plain_version(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "RANGE", 100)
    monkeypatch.setattr(source_divergence, "LOAD", 100)
    monkeypatch.setattr(source_divergence, "WIDE", 64)
    monkeypatch.setattr(source_divergence, "TILE", 4)
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aAbcéß日\U0001f600") for _ in range(rng.randrange(1, 4)))
    rows = [(k, rng.choice(["en", "en", "", None, "日"]), rng.choice(["a", "a", "B", "é", "", None]),
             rng.choice([" ", "-", "1"]).join(word() for _ in range(rng.randrange(60))), 7) for k in range(300)]
    rows += [(300, "xx", "a", None, 7), (301, "xx", "b", "once only", 7), (302, "alone", None, "", 7), (303, "en", "new", "123", 7)]
    rows += [(304, "en", "a", "the\tthe THE " * 30_000, 7)] + rows[:5]
    df = spark.createDataFrame(rows, "doc_id int, lang string, source string, text string, ordinal int")
    got = [tuple(r) for r in source_divergence.divergence(df.repartition(5)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows)
    few = source_divergence.divergence(df, top=3).collect()
    assert {tuple(r) for r in few} == plain_divergence(rows, top=3)
    assert source_divergence.divergence(df.limit(0)).count() == 0
