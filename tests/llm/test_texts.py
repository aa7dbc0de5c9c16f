"""Benchmark passages and boilerplate lines against brute force."""

import random
import re

import pytest

from leadlens.llm import decontamination, line_dedup

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(docs, items, n):
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        for i in range(max(1, len(words) - n + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, ids = WORD.findall(lower(text)), set(), set()
        for window, found in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= found
        out.append((doc, len(words), len(hit), sorted(str(i) for i in ids if i is not None)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_chars", [10_000, 60])
def test_passages_equal_brute_force(spark, block_chars):
    r = random.Random(3)
    text = lambda n: "".join(w + r.choice([" ", ", ", "\n", "--"]) for w in r.choices(
        ["The", "ÉCOLE", "x1", "of", "ß", "日本", "and"], k=n))
    items = [(i, text(r.randint(1, 12))) for i in range(12)] + [(12, None), (13, "?!"), (3, "of x1 of x1"), (None, "ß ß and the")]
    docs = [(i, text(r.randint(0, 60))) for i in range(60)] + [(60, None), (61, ""), (1, "the of"), (1, "the of")]
    docs.append((99, "é" + (items[0][1] or "") * 3))
    got = decontamination.benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), window=4, block_chars=block_chars).collect()
    assert sorted(((g["doc_id"], g["n_words"], g["n_hit"], g["items"]) for g in got), key=str) == expected(docs, items, 4)
    texts = dict(docs)
    for g in got:
        if g["doc_id"] != 1:
            inside = [WORD.findall(lower(texts[g["doc_id"]][s["start"]:s["end"]])) for s in g["spans"]]
            assert sum(map(len, inside)) == g["n_hit"]


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_passages(docs, none).first()["n_hit"] == 0
    assert decontamination.benchmark_passages(docs.limit(0), none).count() == 0


def test_boilerplate_goes_everywhere_but_once(spark):
    site = lambda i: None if i == 7 else f"s{i % 6}"
    docs = [(i, f"own {i}\n All rights reserved. \n\nend {i}" + "\nrare" * (i < 3), site(i), 5, "x") for i in range(12)]
    docs += [(20, None, "s1", 1, "x"), (21, "", "s1", 1, "x"), (22, "All rights reserved.", "s1", 1, "x"), (4, docs[4][1], "s4", 5, "y"),
             (None, "a\nAll rights reserved.", "s9", 1, "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars long, places string")
    got = line_dedup.remove_spread_lines(table, min_sites=5)
    assert got.columns == [*table.columns, "n_removed"]
    rows = {(r["doc_id"], r["places"]): r for r in got.collect()}
    assert len(rows) == got.count() == len(docs)
    for doc_id, text, source, _, places in docs:
        want = text if not text or doc_id == 0 else "\n".join(x for x in text.split("\n") if x.strip() != "All rights reserved.")
        r = rows[doc_id, places]
        assert (r["text"], r["source"]) == (want, source)
        assert r["n_removed"] == int(want != text)
        assert text is None or r["n_chars"] == len(want)
    assert "rare" in rows[1, "x"]["text"]
    assert line_dedup.remove_spread_lines(table.limit(0), 5).count() == 0


def test_lines_near_the_limit_are_counted_exactly(spark):
    rows = [(1000 * k + s, f"line {k}", f"site {s}", 1) for k in range(40, 60) for s in range(k)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    assert line_dedup.boilerplate(docs, 50).count() == 10
