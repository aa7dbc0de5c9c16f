"""Packing and token counts against the tokenizers library and brute force."""

import math
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadlens.llm import packing, token_counts

DOCS = "doc_id long, text string, piece string"


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


def corpus(seed=1):
    r = random.Random(seed)
    words = ["thé", "is", "naïve", "  ", "\n", "don't", "42", "日本", "🙂", "<|endoftext|>", "x" * 30, "of"]
    texts = [None, "", " ", "\n\n", "a\n", "word " * 900] + [
        " ".join(r.choices(words, k=r.randint(1, 90))) for _ in range(150)]
    return [(i, t, "clash") for i, t in enumerate(texts)] + [(5, "same id", "x"), (None, "no id", None)] * 2


def fewest(lengths, size):
    """No packing has fewer sequences: pieces over half a sequence never share one."""
    lengths, best = np.array(lengths), 0
    for least in range(size // 2 + 1):
        alone = (lengths > size - least).sum()
        large = lengths[(lengths <= size - least) & (2 * lengths > size)]
        small = lengths[(2 * lengths <= size) & (lengths >= least)]
        room = len(large) * size - large.sum()
        best = max(best, alone + len(large) + max(0, math.ceil((small.sum() - room) / size)))
    return best


def test_pieces_match_the_tokenizers_library_and_fill_sequences(spark, tokenizer):
    size, rows = 64, corpus()
    docs = spark.createDataFrame(rows, DOCS)
    placed = packing.pack_documents(docs, size)
    got = placed.collect()
    want = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        head = (len(ids) - 1) % size + 1
        for n, at in enumerate([0, *range(head, len(ids), size)]):
            part = ids[at:head if n == 0 else at + size]
            want.append((doc_id, n, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    key = lambda r: tuple(-1 if x is None else x for x in r[:5])
    assert sorted(map(key, got)) == sorted(map(key, want))
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    assert len(sequences) == fewest([r[3] for r in want], size)
    whole = {r["sequence_id"]: len(r["ids"]) for r in packing.sequences(docs, placed, size).collect()}
    assert whole == {s: sum(n for _, n in parts) for s, parts in sequences.items()}


def test_sequences_of_many_groups_meet_again(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    docs = spark.createDataFrame([(i, "of " * (i % 37)) for i in range(600)], "doc_id long, text string")
    got = packing.pack_documents(docs, 64).collect()
    assert len(got) == 600 and len({(r["sequence_id"], r["offset"]) for r in got}) == 600
    assert len({r["sequence_id"] for r in got}) <= math.ceil(sum(r["length"] for r in got) / 64) + 2


def test_search_empties_a_sequence_by_exchanges():
    bins = packing.Bins(np.array([6, 5, 5, 4, 4, 3, 3]), 10)
    bins.bin, bins.fill = np.array([0, 1, 2, 0, 3, 1, 2]), np.array([10, 8, 8, 4])
    bins.search()
    assert (bins.fill > 0).sum() == 3 and bins.fill.max() <= 10
    assert [bins.lengths[bins.bin == b].sum() for b in range(4)] == bins.fill.tolist()


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_counts_follow_token_offsets(spark, tokenizer, rule):
    rows = corpus(2)
    got = {}
    docs = spark.createDataFrame([(i, t) for i, (_, t, _) in enumerate(rows)], "doc_id long, text string")
    for r in token_counts.section_token_counts(docs, rule=rule).collect():
        got.setdefault(r["doc_id"], []).append(r)
    for i, (_, text, _) in enumerate(rows):
        text = text or ""
        parts = text.splitlines(keepends=True) if text else [""]
        found = sorted(got[i], key=lambda r: r["section"])
        assert [text[r["start"]:r["end"]] for r in found] == parts
        # Bytes that each token covers, from the vocabulary itself.
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        section_of = [s for s, part in enumerate(parts) for _ in part.encode()]
        want, at = [0] * len(parts), 0
        from leadlens.llm.tokens import encoder, tokenizer_dir
        for token in ids:
            size = int(encoder(tokenizer_dir())[1][token])
            own = section_of[at:at + size]
            want[own[0] if rule == "first" else max(sorted(set(own)), key=own.count)] += 1
            at += size
        assert [r["n_tokens"] for r in found] == want


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none).count() == 0
    assert token_counts.section_token_counts(none).count() == 0
