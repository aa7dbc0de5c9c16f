"""Repeated passages against brute force, and the FM-index against plain search."""

import random
from collections import Counter

import numpy as np
import pytest

from leadlens.llm import repeats
from leadlens.llm.fm_index import FMIndex


def expected(docs, k):
    words = [(t or "").split() for _, t in docs]
    seen = Counter(tuple(w[i:i + k]) for w in words for i in range(len(w) - k + 1))
    out = []
    for (doc, _), w in zip(docs, words):
        keep = [True] * len(w)
        for i in range(len(w) - k + 1):
            if seen[tuple(w[i:i + k])] > 1:
                keep[i:i + k] = [False] * k
        out.append((doc, len(w), keep.count(False), " ".join(x for x, y in zip(w, keep) if y)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [5, 12, 35])
def test_kept_words_equal_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "SEGMENT", 7)
    r = random.Random(window)
    words = lambda n, of=3000: [f"w{r.randrange(of)}" for _ in range(n)]
    passages = [words(n) for n in (window - 1, window, window + 1, 3 * window)]
    docs = [(i, " ".join(words(r.randint(0, 60)) + r.choice(passages)[r.randint(0, 2):] + words(r.randint(0, 9)))) for i in range(80)]
    docs += [(90, "For " * 200), (91, "a b c " * 50), (92, None), (93, ""), (94, docs[3][1]), (95, " ".join(words(300, 2))),
             (96, "short"), (97, "short"), (5, docs[5][1]), (None, "x " + docs[7][1])]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, spans string")
    got = repeats.remove_repeats(table, window)
    assert sorted((tuple(g) for g in got.collect()), key=str) == expected(docs, window)
    assert repeats.remove_repeats(table.limit(0), window).count() == 0


def test_backward_steps_count_occurrences():
    r = np.random.default_rng(2)
    text = np.r_[r.integers(1, 5, 400), 0]
    index = FMIndex(text, 8)
    for _ in range(200):
        at, n = r.integers(0, 390), r.integers(1, 9)
        pattern, low, high = text[at:at + n], np.array([0]), np.array([len(text)])
        for code in pattern[::-1]:
            low, high = index.extend(np.array([code]), low, high)
        assert high[0] - low[0] == sum(np.array_equal(text[i:i + n], pattern) for i in range(len(text) - n + 1))
