"""Periodic runs against a search over all periods."""

import random

import pytest

from leadlens.llm.periodic_runs import periodic_runs


def all_runs(words, least):
    """Every run as start, length and smallest period, by comparing all pairs of words."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        unit = [f"w{rng.randint(0, rng.choice([1, 3, 40]))}" for _ in range(rng.randint(1, 25))]
        words += (unit * rng.randint(1, 9))[:rng.randint(1, 150)]
    return words


@pytest.mark.parametrize("least", [3, 12, 30])
def test_runs_equal_a_search_over_all_periods(spark, least):
    rng = random.Random(least)
    texts = [repetitive(rng) for _ in range(300)]
    docs = spark.createDataFrame([(i, "\n ".join(w), i) for i, w in enumerate(texts)],
                                 "doc_id long, text string, runs long")
    rows = {r["doc_id"]: r for r in periodic_runs(docs, least).collect()}
    assert len(rows) == len(texts)
    for i, words in enumerate(texts):
        want = all_runs(words, least)
        assert [tuple(r) for r in rows[i]["runs"]] == want
        assert rows[i]["n_words"] == len(words) and rows[i]["collapsed"] == collapsed(words, want)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, "a " * 20), (1, None), (2, ""), (2, " \t\n"), (3, "é é " * 12), (3, "é é " * 12)],
        "doc_id long, text string")
    rows = sorted(((r["doc_id"] or 0, r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"])
                   for r in periodic_runs(docs).collect()))
    # A no-break space is no separator, and runs never reach into the next row.
    same = (3, 12, [(0, 12, 1)], "é é")
    assert rows == [(0, 20, [(0, 20, 1)], "a"), (1, 0, [], ""), (2, 0, [], ""), (2, 0, [], ""), same, same]
    assert periodic_runs(docs.limit(0)).collect() == []


def test_a_very_long_text(spark):
    docs = spark.createDataFrame([(1, "x y z " * 200_000 + "end")], "doc_id long, text string")
    row = periodic_runs(docs).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 600_000, 3)] and row["collapsed"] == "x y z end"
