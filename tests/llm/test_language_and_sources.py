"""Source divergence, hard negatives and language identification on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carapace.llm import hard_negatives, language_id, source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, item string, text string, lang string, source string"


def _prose(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    languages = {"aa": ["ba", "ko", "Ri", "é"], "bb": ["sh", "ost", "um", "ß"], None: ["ba", "um"]}
    out = [(0, "x", None, "aa", "s0"), (1, "x", " 12 . ", "cc", None), (2, "x", "", None, "s1"), (3, "x", "lonely", "cc", "s2")]
    for i in range(4, 160):
        lang = rng.choice(list(languages))
        out.append((i, "x", _prose(rng, languages[lang], rng.randint(1, 60)), lang, f"s{rng.randint(0, 4)}"))
    return out + [(200, "x", "KO ba-ko ba_ba\u00a0ba " * 40_000, "aa", "s0"), *out[-3:]]


def brute_divergences(rows, min_docs, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, _, text, lang, source in rows:
        terms = [t.translate(lower) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in documents[lang].items() if n >= min_docs]
        sources = {source: groups[lang, source] for of, source in groups if of == lang}
        whole = sum(sources.values(), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        q = shares(whole)
        p = {source: shares(counts) for source, counts in sources.items()}
        for source in sources:
            pairs = [(-sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != source]
            terms = [(-((p[source][t] - q[t]) ** 2 // q[t]), t) for t in kept if sources[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, source, part, item, -value, i) for i, (value, item) in enumerate(found, 1))


def test_divergences_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK", 7)
    got = source_divergence.source_divergences(spark.createDataFrame(rows, DOCS), min_docs=3, top=9)
    assert Counter(map(tuple, got.collect())) == Counter(brute_divergences(rows, 3, 9))
    assert source_divergence.source_divergences(spark.createDataFrame([], DOCS)).count() == 0


def test_run_lengths_give_the_same_sums_as_single_terms():
    rng = np.random.default_rng(1)
    shares, weights = rng.integers(1, 5, (40, 3)), rng.integers(1, 9, 40)
    for a, b, value in source_divergence.compare_columns(shares, weights):
        p, q = shares[:, a], shares[:, b]
        assert value == ((p - q) ** 2 // q * weights).sum()


VECTORS = "vec_id long, label int, score double, embedding array<double>"


def brute_negatives(rows, anchors):
    usable = [r for r in rows if r[1] is not None and r[3] is not None and all(x is not None and math.isfinite(x) for x in r[3])]
    vectors = {r[0]: [math.floor(256 * x) for x in r[3]] for r in usable}
    labels = {r[0]: r[1] for r in usable}
    for anchor in anchors & vectors.keys():
        scored = sorted((-sum(a * b for a, b in zip(vectors[anchor], v)), i) for i, v in vectors.items() if i != anchor)
        positives = [(i, -s) for s, i in scored if labels[i] == labels[anchor]][:5]
        others = [(i, -s) for s, i in scored if labels[i] != labels[anchor]]
        for positive, best in positives:
            found = [(i, s) for i, s in others if 50 * best <= 100 * s <= 95 * best][:3]
            yield from ((anchor, positive, rank, i, best, s) for rank, (i, s) in enumerate(found, 1))


@pytest.mark.parametrize("size", [1.0, 900.0])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 5)
    monkeypatch.setattr(hard_negatives, "_FOUND", 50)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(3, 12))
    data = []
    for i in range(300):
        near = centres[i % 3] + rng.normal(size=12) * 0.6
        data.append((i, int(rng.integers(0, 3)), 0.0, [float(x) * size for x in near / np.linalg.norm(near)]))
    data += [(300 + i, i % 2, 0.0, data[7][3]) for i in range(40)]  # one common vector
    data += [(400, None, 0.0, data[0][3]), (401, 1, 0.0, None), (402, 1, 0.0, [math.nan] * 12), (403, 1, 0.0, [None] * 12)]
    data += [(404, 1, 0.0, [0.0] * 12), (405, 9, 0.0, data[3][3])]
    anchors = {i for i, *_ in data if i % 9 == 0 or i > 395}
    df = spark.createDataFrame(data, VECTORS)
    got = hard_negatives.hard_negatives(df, df.where(F.col("vec_id").isin(*anchors)))
    assert Counter(map(tuple, got.collect())) == Counter(brute_negatives(data, anchors))


def test_no_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(empty, empty).count() == 0


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(3)
    for low, high in ((-3, 4), (-(1 << 19), 1 << 19), (0, 1)):
        a, c = rng.integers(low, high, (6, 24)), rng.integers(low, high, (9, 24))
        assert (hard_negatives.scores(hard_negatives.subset_sums(a), hard_negatives.bit_planes(c)) == c @ a.T).all()


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    syllables = {"aa": ["ba", "ko", "ri", "né", "tu"], "bb": ["sch", "ost", "um", "eiß", "end"], "cc": ["ka", "ko", "ost", "wi"]}
    texts = [(i, lang, _prose(rng, syllables[lang], 30)) for i, lang in enumerate(rng.choices(list(syllables), k=400))]
    df = spark.createDataFrame(texts, "score long, lang string, text string")
    known = language_id.learn_languages(df.where("score % 4 != 2"))
    assert set(known) == set(syllables)
    held_out = language_id.identify_languages(df.where("score % 4 = 2").withColumnRenamed("score", "id"), known).collect()
    assert sum(r.lang == r.lang_pred for r in held_out) > 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in held_out)


def test_texts_without_language(spark):
    odd = spark.createDataFrame([(None, "a"), ("", "b"), ("12 .\n", "c"), ("Ba " * 300_000, None), ("x", "d")], "text string, score string")
    known = {"aa": b"ba ko", "bb": b"sch um"}
    got = {r.text and r.text[:2]: r for r in language_id.identify_languages(odd, known).collect()}
    assert [(got[t].lang_pred, got[t].score, got[t].lang_rejected) for t in (None, "", "12")] == [("und", 0.0, True)] * 3
    assert got["Ba"].lang_pred in known and got["x"].lang_rejected
    assert {r.lang_pred for r in language_id.identify_languages(odd, {}).collect()} == {"und"}
    assert {r.score for r in language_id.identify_languages(odd, {"aa": b"ba"}).collect()} == {0.0, 1.0}
    nothing = spark.createDataFrame([], "text string, lang string")
    assert language_id.learn_languages(nothing) == {}
    assert language_id.identify_languages(nothing, known).count() == 0
