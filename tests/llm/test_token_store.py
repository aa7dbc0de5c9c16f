"""Stores of token ids: what is read equals what the tokenizer gives."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadlens.llm import token_store
from leadlens.llm.tokens import encode, tokenizer_dir


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(tokenizer_dir(), "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


def ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_round_trip_in_order_of_ids(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_store, "FILE_BYTES", 2000)  # several files
    texts = ["", None, "one line", "Ünïcode ✓ text", "a\n\n b  " * 40, "long " * 30_000]
    rows = [(i * 7919 % 1009, f"{texts[i % 6] or ''}{i}" if i % 6 > 1 else texts[i % 6], "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(5)
    store = token_store.write_ids(docs)
    read = {r["doc_id"]: r for r in token_store.read_ids(spark, store).collect()}
    start = 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        want = ids(tokenizer, text)
        assert np.frombuffer(read[doc_id]["ids"], "<u4").tolist() == want
        assert (read[doc_id]["start"], read[doc_id]["n_tokens"]) == (start, len(want))
        start += len(want)
    assert spark.read.parquet(f"{store}/index").select("file").distinct().count() > 1
    one = token_store.read_ids(spark, store, f"doc_id = {rows[2][0]}").collect()
    assert [r["doc_id"] for r in one] == [rows[2][0]]


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b"), (None, None), (5, "same"), (5, "same"), (5, "")], schema)
    rows = token_store.read_ids(spark, token_store.write_ids(docs)).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in rows] == [
        (None, 0, 1), (None, 1, 3), (5, 4, 1), (5, 5, 2), (5, 7, 2)]
    empty = token_store.write_ids(spark.createDataFrame([], schema))
    assert token_store.read_ids(spark, empty).collect() == []


def test_a_store_with_another_dictionary_is_refused(spark):
    store = token_store.write_ids(spark.createDataFrame([(1, "text")], "doc_id long, text string"))
    with open(f"{store}/dictionary", "ab") as f:
        f.write(b"more")
    with pytest.raises(Exception, match="was not written with the dictionary"):
        token_store.read_ids(spark, store).collect()


@pytest.mark.parametrize("blank", [" ", "\n", "　"])
@pytest.mark.parametrize("after", ["word", "", "\n!"])
def test_very_long_runs_of_blanks(tokenizer, blank, after):
    text = f"A word{blank * 1_200_000}{after}"
    assert encode(text, tokenizer_dir()).tolist() == ids(tokenizer, text)[:-1]
