"""Collocations against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from roadtrace.llm import collocations
from tests.llm.plain import odd_documents


def _plain(rows, longest, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        kept = []
        for phrase, a in frequent.items():
            score, k = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            held = any(len(q) > len(phrase) and 100 * b >= 50 * a and
                       any(q[i:i + len(phrase)] == phrase for i in range(len(q) - len(phrase) + 1)) for q, b in frequent.items())
            if not held:
                kept.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:most], start=1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest,shards", [(3, 2), (4, 3)])
def test_equals_plain_counting(spark, monkeypatch, longest, shards):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 50)
    rng = random.Random(longest)
    vocabulary = ["the", "The", "of", "New", "york", "city", "Éa", "x" * 40, "-", "a_b"] + [f"w{n}" for n in range(30)]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ", ", "\n", "!", "\r\n", " "]
    texts = ["".join(rng.choice(vocabulary[:5 + n % 30]) + rng.choice(gaps) for _ in range(rng.randrange(120))) for n in range(90)]
    rows = [(rng.choice(["en", "de", None]), text) for text in texts] + [("en", None), ("de", ""), ("fr", " ., ")] + [("de", texts[0])] * 3
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int")
    got = collocations.find_collocations(docs, 40, longest=longest, least=6, shards=shards)
    want = _plain(rows, longest, 6, 40)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 60


def test_odd_documents(spark):
    docs = odd_documents(spark)
    got = collocations.find_collocations(docs, 10**6)
    assert sorted(map(tuple, got.collect())) == _plain([(r.lang, r.text) for r in docs.collect()], 3, 10, 10**6)
    assert collocations.find_collocations(docs.limit(0), 5).count() == 0


def test_scores_of_huge_counts_are_exact(spark):
    a, l, r = 3 * 10**12 + 1, 4 * 10**12 + 3, 5 * 10**12 + 7
    counts = spark.createDataFrame([("en", "x", 1, l), ("en", "y", 1, r), ("en", "x y", 2, a)], collocations.COUNTS)
    assert collocations.score_phrases(counts).first().score == 10**6 * a * a // (l * r)


def test_words_that_are_names_of_languages(spark):
    rows = [("en", "es en " * 10), ("es", "en es es " * 20), ("und", "und en " * 30)]
    counts = collocations.count_phrases(spark.createDataFrame(rows, "lang string, text string"), longest=2)
    assert {(r.lang, r.phrase): r.n for r in counts.where("size = 1").collect()} == {
        ("en", "es"): 10, ("en", "en"): 10, ("es", "en"): 20, ("es", "es"): 40, ("und", "und"): 30, ("und", "en"): 30}
