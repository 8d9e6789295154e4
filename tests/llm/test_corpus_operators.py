"""Lines, sentences, mixing, languages and search against plain versions. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cablescope.llm import language, nearest, repeated_sentences, site_lines, source_mix


def test_site_lines_match_plain_shares(spark):
    rng = random.Random(1)
    rows = []
    for k in range(300):
        site = rng.choice(["a", "a", "a", "b", None])
        lines = [f"line {rng.randrange(3000)}" for _ in range(rng.randrange(1, 9))]
        lines += rng.sample(["  menu ", "", "footer", "menu", f"only {site}"], rng.randrange(4))
        rng.shuffle(lines)
        rows.append((k, site, "\n".join(lines), 7))
    rows += [(k, "a", "the copied page\nmenu", 7) for k in range(300, 380)]  # copies count as one page
    rows += [(400, "a", None, 7), (401, "new", "menu\nfooter", 7), (402, None, "", 7), (403, "a", "x\r\nmenu\r\n\n" * 900, 7)]
    df = spark.createDataFrame(rows, "doc_id int, source string, text string, common int")
    got = {r.doc_id: r for r in site_lines.drop_common_lines(df, ratio=0.1, unseen=25, dropped_col="cut").collect()}
    pages, seen = defaultdict(set), defaultdict(Counter)
    for _, site, text, _ in rows:
        if text is not None and text not in pages[site]:
            pages[site].add(text)
            seen[site].update({x.strip() for x in text.split("\n")} - {""})
    assert len(got) == len(rows)
    for k, site, text, _ in rows:
        bad = {x for x, n in seen[site].items() if n > 0.1 * (len(pages[site]) + 25)}
        kept = None if text is None else [x for x in text.split("\n") if x.strip() not in bad]
        assert got[k].text == (None if text is None else "\n".join(kept)) and got[k].common == 7
        assert got[k].cut == (0 if text is None else text.count("\n") + 1 - len(kept))
    assert got[300].text == "the copied page" and got[401].text == "menu\nfooter"
    assert site_lines.drop_common_lines(df.limit(0)).count() == 0


def test_lines_on_most_pages_of_small_sites(spark):
    rows = [(f"site{n}", f"text {k} of {n}\n{'most' if k else 'one'}\nfooter") for n in range(1, 7) for k in range(n)]
    df = spark.createDataFrame(rows, "source string, text string")
    got = {(r.source, r.text) for r in site_lines.drop_common_lines(df).collect()}
    want = {(s, t.replace("\nfooter", "") if s >= "site3" else t) for s, t in rows}
    assert got == {(s, t.replace("\nmost", "") if s >= "site4" else t) for s, t in want}


def test_join_of_a_very_common_run_is_split(spark):
    passage = " ".join(f"shared{k}" for k in range(30))
    rows = [(k, f"{passage}. own{k}.") for k in range(8000)] + [(k, " ".join(f"w{k}x{j}" for j in range(60))) for k in range(8000, 8200)]
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    before = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        found = repeated_sentences.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
        got = {r.doc_id: r.text for r in found.collect()}
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "SortMergeJoin(skew=true)" in plan
    assert sum("shared7" in t for t in got.values()) == 1 and len(got) == len(rows)


def plain_runs(text):
    """Runs as (first word, word after the last), and the sentence of each word."""
    words, sentence, number = [], [], 0
    for m in re.finditer(r"(\S+)(\s*)", text):
        words.append(m[1])
        sentence.append(number)
        number += bool(re.search("[.!?]", m[1]) or "\n" in m[2])
    n = len(words)
    cuts = {a for a in range(n) if a == 0 or sentence[a] != sentence[a - 1]}
    for a in range(n - 11):
        if sentence[a] == sentence[a + 11]:
            cuts.add(min(range(a, a + 12), key=lambda k: (xxhash.xxh32_intdigest(words[k]), -k)))
    cuts, found = [*sorted(cuts), n], []
    for k, a in enumerate(cuts[:-1]):
        ends = [b for j, b in enumerate(cuts) if j > k and (b - a >= 25 or j - k >= 3 and b - a >= 15)]
        found += [(a, b) for b in ends[:1]]
    return words, sentence, found


def test_repeated_sentences_match_plain_search(spark):
    rng = random.Random(2)
    made = lambda n: " ".join(rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(n))
    sentence = lambda: made(rng.randrange(1, 40)).capitalize() + rng.choice([". ", "! ", ".\n", "\n"])
    shared = ["".join(sentence() for _ in range(rng.randrange(2, 8))) for _ in range(5)]
    texts = [None, "", "...", "One. Two. Three.", "a b c d e f. " * 40, " \n" + shared[0]]
    texts += ["".join(rng.choice([sentence(), rng.choice(shared)]) for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    texts += texts[10:13]
    df = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, place int")
    got = {r.doc_id: r for r in repeated_sentences.remove_repeats(df.repartition(4)).collect()}
    seen = {}
    for k, text in enumerate(texts):
        words, sentences, runs = plain_runs(text or "")
        gone = set()
        for a, b in runs:
            if seen.setdefault(tuple(words[a:b]), (k, a)) != (k, a):
                gone |= set(range(a, b))
        pieces = re.findall(r"\S+\s*", text or "")
        kept = re.match(r"\s*", text or "")[0] + "".join(p for n, p in enumerate(pieces) if n not in gone)
        assert (got[k].text, got[k].removed_sentences) == (kept, len({sentences[n] for n in gone})), k
        assert got[k].removed_bytes == len(text or "") - len(kept)
    assert any(r.removed_sentences for r in got.values())
    assert repeated_sentences.remove_repeats(df.limit(0)).count() == 0


def test_repeats_that_begin_inside_a_sentence(spark):
    rng = random.Random(5)
    made = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    rows = []
    for k in range(0, 200, 2):
        shared = made(50)
        for at in rng.sample(range(0, 50, 7), rng.randrange(3)):
            shared[at] += "."
        rows += [(k + n, " ".join(made(rng.randrange(1, 40)) + shared + made(rng.randrange(1, 40)))) for n in (0, 1)]
    got = {r.doc_id: r for r in repeated_sentences.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows:
        cut = len(text.split()) - len(got[k].text.split())
        assert 25 <= cut <= 50 if k % 2 else cut == 0, k


def test_repeats_of_short_lines_and_without_spaces(spark):
    rng = random.Random(6)
    signs = lambda n, low, high: "".join(chr(rng.randrange(low, high)) for _ in range(n))
    menu = "".join(f"- item {k}\n" for k in range(9))
    shared = [menu, "Yes. No. " * 3 + "Why? Well! So. Now. I see. Go on. Oh. Stop. Not me.\n",
              signs(75, 0x4E00, 0x9FA0), signs(75, 0xE01, 0xE2F), signs(900, 97, 123)]
    rows = [(2 * k + n, f"Own{k}{n} words{n}.\n{text}\nThe end of {k}{n}.") for k, text in enumerate(shared) for n in (0, 1)]
    rows += [(50 + n, f"{n} 1 2.\nOne two. Three four. Five six.\n{n} 3 4.") for n in (0, 1)]  # too short for a repeat
    rows += [(60 + n, signs(30 + n, 0x4E00, 0x9FA0) + shared[2] + signs(40 - n, 0x4E00, 0x9FA0)) for n in (0, 1)]
    got = {r.doc_id: r for r in repeated_sentences.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows:
        if k >= 60:
            assert len(text) - 75 <= len(got[k].text) <= len(text) - 50
        elif k % 2 and k < 50:
            assert len(got[k].text) < len(text) - len(shared[k // 2]) / 2, k
        else:
            assert got[k].text == text


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left, free = {}, share * sum(sizes.values()), set(order)
    while True:
        level = left / sum(weight[s] for s in free) if free else 0
        over = {s for s in free if weight[s] * level > most * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over


@pytest.mark.parametrize("part", [7, 50_000])
def test_mix_meets_targets(spark, monkeypatch, part):
    monkeypatch.setattr(source_mix, "PART", part)
    rng = random.Random(3)
    names = ["é", "z", "", None, "a", "B", "big"]
    rows = [(k, rng.choice([*names, "big", "big", "big"]), " ".join(["w"] * int(rng.paretovariate(0.8) * 5 % 3000)), 1) for k in range(900)]
    rows += [(5000 + k, "big", "same size here", 1) for k in range(200)] + [(6000, "empty", None, 1), (6001, "a", "x\x1cy \x0b z", 1), (None, "a", "b c", 1)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = source_mix.mix(df).collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, source_mix.mix(df.repartition(5)).collect()))
    source = {r[0]: r[1] for r in rows}
    sizes, taken = Counter(), Counter()
    for k, s, text, _ in rows:
        sizes[s] += len((text or "").encode().split())
    want = plain_targets(sizes)
    for r in got:
        assert r.taken <= 2 * r.size and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.01 * want[s] + 3 for s in want), (taken, want)
    assert source_mix.mix(df.limit(0)).count() == 0


WORDS = {"en": "the of and house water with from night there", "de": "der und nicht haus wasser über für nacht straße",
         "fr": "le les des maison eau avec être nuit où", "es": "el los casa agua con por niño noche más"}


def test_languages_on_held_out_rows(spark):
    rng = random.Random(4)
    rows = []
    for k in range(800):
        true = rng.choice(list(WORDS))
        text = " ".join(rng.choice(WORDS[true].split()) for _ in range(rng.randrange(3, 60)))
        # A tenth declares a wrong language, a fifth none.
        said = rng.choice(list(WORDS)) if rng.random() < 0.1 else None if rng.random() < 0.2 else true.upper()
        rows.append((k, true, text, said, f"www.site{rng.randrange(9)}.{true if rng.random() < 0.7 else 'com'}", "old"))
    odd = [(900, None, None, "en", "x.de", ""), (901, None, "12345 --- 678", "en", None, ""), (902, None, "zqxj vkwq xzjq qqxz kvjx " * 30, None, None, ""),
           (903, "de", "Wasser " * 80_000, None, None, ""), (904, "en", "A.", "en", "x", ""), (905, "fr", "où", "xx", "b.fr", None)]
    df = spark.createDataFrame(rows + odd, "id long, true string, text string, lang string, source string, identified string")
    got = {r.id: r for r in language.identify(df).collect()}
    assert len(got) == 806
    assert np.mean([got[r[0]].identified.language == r[1] for r in rows]) > 0.98
    assert [got[k].identified.language for k in range(900, 906)] == [None, None, None, "de", "en", "fr"]
    assert language.identify(df.limit(0)).count() == 0


def test_host_and_suffix_decide_where_the_text_does_not(spark):
    rows = [(k, WORDS["de"], None, f"h{k % 5}.de") for k in range(200)] + [(k, WORDS["fr"], None, f"h{k % 5}.fr") for k in range(200, 400)]
    rows += [(400, "ab", None, "h1.de"), (401, "ab", None, "h1.fr"), (402, "ab", None, "new.fr")]
    labelled = [(k, t, "de" if k < 200 else "fr", h) for k, t, _, h in rows[:400]]
    df = spark.createDataFrame(labelled + rows[400:], "id long, text string, lang string, source string")
    got = {r.id: r.identified.language for r in language.identify(df, ("de", "fr")).where("id >= 400").collect()}
    assert got == {400: "de", 401: "fr", 402: "fr"}


@pytest.mark.parametrize("block", [50, 20_000])
def test_nearest_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK", block)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", block // 10)
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(size=(2500, 16)), rng.normal(size=(1, 16)) + 0.01 * rng.normal(size=(900, 16)),
                        np.repeat(rng.normal(size=(3, 16)), 30, axis=0)]).astype("f4")
    rows = [(k * 5, p.tolist(), 1) for k, p in enumerate(points)]
    odd = [(100_000, None, 1), (100_100, [0.0] * 16, 1), (100_200, [None] * 16, 1), (100_300, [float("inf")] * 16, 1), (None, rows[0][1], 1), (100_400, [1.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    found = defaultdict(list)
    for r in nearest.nearest(df).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    points, ids, hits = points.astype("f8"), np.arange(len(points)) * 5, 0
    asked = ids[ids % 100 == 0]
    assert sorted(found) == asked.tolist()
    for q in asked:
        far = np.sqrt(((points - points[q // 5]) ** 2).sum(1))
        far[q // 5] = np.inf
        best = ids[np.lexsort((ids, far))[:10]]
        assert [x[0] for x in found[q]] == list(range(1, 11))
        assert all(s == far[v // 5] for _, v, s in found[q]) and [x[1:][::-1] for x in found[q]] == sorted(x[1:][::-1] for x in found[q])
        hits += len({x[1] for x in found[q]} & set(best))
    assert hits >= 0.9 * 10 * len(asked)


def test_nearest_with_few_rows(spark):
    df = spark.createDataFrame([(k, [float(k), 1.0]) for k in (0, 3, 5, 9)], "vec_id long, embedding array<double>")
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest.nearest(df).orderBy("rank").collect()] == [(0, 1, 3), (0, 2, 5), (0, 3, 9)]
    assert nearest.nearest(df.limit(0)).count() == 0 and nearest.nearest(df.where("vec_id > 0")).count() == 0
    assert nearest.nearest(df.select("vec_id", F.lit(None).cast("array<float>").alias("embedding"))).count() == 0
