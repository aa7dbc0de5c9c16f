"""Near-duplicate groups against brute force."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from leadlens.llm import near_duplicates
from leadlens.llm.components import components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs):
    sets, top = [shingles(t) for _, t in docs], list(range(len(docs)))

    def root(i):
        while top[i] != i:
            i = top[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                top[root(i)] = root(j)
    ids = {}
    for i, (doc, _) in enumerate(docs):
        ids.setdefault(root(i), []).append(doc)
    return sorted((doc, len(sets[i]), min(ids[root(i)])) for i, (doc, _) in enumerate(docs))


@pytest.mark.parametrize("frequent", [2, 100])
def test_groups_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)
    r = random.Random(frequent)
    word = lambda: "".join(r.choices("abcdefÉ", k=4))
    passage = [word() for _ in range(60)]
    docs = [None, "", " \n", "one", "One", "one two", "a b c d e", "A b c d e"]
    for n in (8, 30, 150, 700):
        for _ in range(3):
            base = [word() for _ in range(n)] + passage * r.randint(0, 1)
            for _ in range(14):
                copy = list(base)
                for _ in range(r.randint(0, max(1, n // 25))):
                    copy[r.randrange(len(copy))] = word()
                docs.append(" ".join(copy[:len(copy) - r.randint(0, n // 6)]))
    r.shuffle(docs)
    rows = [(3 * i + 1, t) for i, t in enumerate(docs)] + [(4, docs[1])]
    table = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, n string")
    got = near_duplicates.near_duplicate_groups(table)
    assert sorted(tuple(g) for g in got.collect()) == expected(rows)


def test_tables_without_links(spark):
    table = spark.createDataFrame([(1, None), (None, "a b"), (2, "a b c")], "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(table).collect()
    assert {tuple(g) for g in got} == {(1, 0, 1), (None, 1, None), (2, 1, 2)}
    assert near_duplicates.near_duplicate_groups(table.limit(0)).count() == 0


def test_answers_about_shared_shingles_do_not_grow_with_the_ranges(spark):
    r = random.Random(5)
    passage = " ".join(str(r.random()) for _ in range(40))
    texts = [" ".join(str(r.random()) for _ in range(20)) + " " + passage * (i % 2) for i in range(12)] * 3
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    every = [shingles(t) for t in set(texts)]
    expected = sorted(n for s in every if (n := len(s & set().union(*(o for o in every if o is not s)))))
    whole = lambda batch: {near_duplicates.set_key(s): s for _, s in near_duplicates.shingle_sets(batch["text"])}
    sizes = set()
    for ranges in (8, 300):
        asked = table.mapInArrow(near_duplicates._deal(ranges, whole), near_duplicates.QUESTIONS)
        answers = asked.groupBy("part").applyInArrow(near_duplicates._share, near_duplicates.ANSWERS)
        sizes.add(answers.selectExpr("sum(length(numbers))").first()[0])
        counts = near_duplicates.shared_counts(table, whole, ranges * near_duplicates.RANGE_SHINGLES)
        assert sorted(c["shared"] for c in counts.collect()) == expected
    assert len(sizes) == 1 and sizes.pop() > 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 100)], "a long, b long")
    got = {g["set_key"]: g["grp"] for g in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_bitmaps_never_differ_more_than_their_sets():
    r = np.random.default_rng(3)
    for n in (1, 20, 400, 5000):
        base = r.integers(0, 1 << 63, n, np.uint64)
        for changed in (0, 1, n // 7, n):
            other = np.concatenate([base[changed:], r.integers(0, 1 << 63, changed, np.uint64)])
            bits = near_duplicates.bitmap(base) ^ near_duplicates.bitmap(other)
            assert sum(int(b).bit_count() for b in bits.view(np.uint64)) <= len(np.setxor1d(base, other))


def peak_mb(rows):
    tracemalloc.start()
    try:
        for _ in rows:
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_a_batch_of_texts_takes_little_memory():
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(400)) for i in range(1, 2001)])
    assert texts.nbytes > 4e6
    assert peak_mb(near_duplicates.shingle_sets(texts)) < 30


def test_packing_takes_a_few_times_the_memory_of_the_shingles():
    sets = {k: np.random.default_rng(k).integers(0, 1 << 63, 500).astype(np.uint64) for k in range(2000)}
    batch = pa.record_batch({"doc_id": pa.array(range(2000))})
    shingles_mb = sum(s.nbytes for s in sets.values()) / 1e6
    assert peak_mb(near_duplicates._deal(8, lambda _: dict(sets))(iter([batch]))) < 4.5 * shingles_mb
