"""The quality and toxicity models: rules of probability and held-out accuracy.

All texts are made up of invented words, except for the labelled documents of sf0.1.
"""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from leadlens.llm import quality, toxicity


def invented(r, n, syllables="ka lo mi ten ra vo su ne"):
    return " ".join("".join(r.choices(syllables.split(), k=r.randint(1, 3))) for _ in range(n))


def test_probabilities_after_a_context_add_up_to_one(spark):
    letters = [ord(c) for c in "abc \n"]
    docs = spark.createDataFrame([("abcabc abacab cab ab", True), ("cc bb", False)], "text string, trusted boolean")
    counts = {r["gram"]: r["n"] for r in quality.ngram_counts(docs, 3).collect()}
    assert counts[ord("a") << 16 | ord("b") << 8 | ord("c")] == 2 and 0 in counts.values()
    grams = [(a << 16 | b << 8 | c,) for a, b, c in itertools.product(letters, letters, range(256))]
    rated = quality.kneser_ney(spark.createDataFrame(
        [(g, counts.get(g, 0)) for g, in grams], "gram long, n long"), 3)
    sums = rated.groupBy((F.col("gram") / 256).cast("long").alias("context")).agg(F.sum("p").alias("p"), F.min("p").alias("least")).collect()
    assert len(sums) == 25
    assert all(abs(s["p"] - 1) < 1e-9 and s["least"] > 0 for s in sums)


def test_packed_joins_give_the_plain_sum(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_NGRAMS", 20)
    monkeypatch.setattr(quality, "PIECE_BYTES", 900)
    r = random.Random(4)
    rows = [(i, invented(r, r.randint(1, 50)), i) for i in range(60)] + [(60, "a" * 3000, 60), (61, "é", 61), (61, "é", 61), (62, "", 62), (None, "of", 63)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key long")
    model = quality.kneser_ney(quality.ngram_counts(docs.withColumn("trusted", F.col("doc_id") < 50))).withColumn("p_odd", F.col("p") / 2)
    p = {m["gram"]: m["p"] for m in model.collect()}
    got = {m["doc_id"]: m["perplexity"] for m in quality.perplexities(docs, model).collect()}
    assert set(got) == {row[0] for row in rows if row[1]}
    # Where n-grams are rated makes no difference.
    for some in (model.where("gram % 3 = 0"), model):
        again = {m["doc_id"]: m["perplexity"] for m in quality.perplexities(docs, model, frequent=some).collect()}
        assert again == pytest.approx(got, rel=1e-5)
    for doc_id, text, key in rows:
        if text:
            b = b"\n" * (quality.ORDER - 1) + text.encode()
            logs = [np.log(p[int.from_bytes(b[i:i + quality.ORDER])]) for i in range(len(b) - quality.ORDER + 1)]
            assert got[doc_id] == pytest.approx(np.exp(-np.mean(logs)) * (1 + key % 2))


def test_junk_is_rejected_and_clean_text_kept(spark):
    r = random.Random(5)
    clean = [(i, invented(r, 80), "xx" if i % 2 else None, "extra") for i in range(300)]
    junk = [(1000 + i, "".join(r.choices("#$%|!9Q", k=300)), "xx", "extra") for i in range(30)]
    odd = [(2000, None, "xx", ""), (2001, "", None, ""), (2002, clean[0][1], "new", "")]
    docs = spark.createDataFrame(clean + junk + odd, "doc_id long, text string, lang string, limit string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 300, 3)] + [(None,), (0,)], "doc_id long")
    got = {x["doc_id"]: x for x in quality.rate_quality(docs, trusted).collect()}
    assert len(got) == docs.count()
    assert not any(got[d[0]]["accepted"] for d in junk + odd[:2]) and got[2002]["accepted"]
    assert sum(got[d[0]]["accepted"] for d in clean) >= 297
    assert all(x["accepted"] == bool(x["perplexity"]) for x in quality.rate_quality(docs, trusted.limit(0)).collect())
    assert quality.rate_quality(docs.limit(0), trusted).count() == 0


def test_a_rare_language_keeps_its_limit_among_many_trusted_texts(spark):
    many = spark.range(120_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("kalo miten "), F.col("id") % 1000).alias("text"), F.lit("xx").alias("lang"))
    few = spark.createDataFrame([(200_000 + i, "ravo sune", f"rare{i}") for i in range(40)]
                                + [(300_000 + i, f"{i * 7919 % 10_007}#%!" * 3, "odd") for i in range(200)], many.schema)
    docs = many.unionByName(few)
    limits = quality.rate_quality(docs, docs.select("doc_id")).groupBy("lang").agg(F.max("limit").alias("limit")).collect()
    limits = {x["lang"]: x["limit"] for x in limits}
    # Without its only text, a language would get the highest limit of all.
    assert len(limits) == 42 and all(limits[f"rare{i}"] < limits["odd"] for i in range(40))


def test_repeated_words_are_rejected_on_held_out_labels(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 1
    rated = quality.rate_quality(docs, labels.where((F.col("quality") == 1) & ~held_out).select("doc_id"))
    words = F.split("text", r"\s+")
    repeated = (F.size(words) >= 5) & (F.size(F.array_distinct(words)) * 10 <= F.size(words))
    found = (rated.select("doc_id", "accepted").join(labels, "doc_id").join(docs.select("doc_id", repeated.alias("repeated")), "doc_id")
             .agg(F.avg(F.when((F.col("quality") == 0) & F.col("repeated"), (~F.col("accepted")).cast("int"))).alias("junk"),
                  F.avg(F.when((F.col("quality") == 1) & held_out, (~F.col("accepted")).cast("int"))).alias("clean"))).first()
    assert found["junk"] > 0.5 and found["clean"] < 0.02


def test_voters_that_repeat_each_other_count_less():
    r = np.random.default_rng(1)
    toxic = r.random(20_000) < 0.2
    votes = r.random((len(toxic), toxicity.VOTERS)) < np.where(toxic, 0.7, 0.1)[:, None]
    votes[:, 1] = votes[:, 2] = votes[:, 0]
    number = votes @ (1 << np.arange(toxicity.VOTERS))
    patterns, at, n = np.unique(number, return_inverse=True, return_counts=True)
    known = np.zeros((len(patterns), 2))
    np.add.at(known, (at[:500], toxic[:500].astype(int)), 1)
    model = toxicity.LabelModel(patterns, n, known)
    assert np.allclose(model.rate[1], 0.7, atol=0.06) and np.allclose(model.rate[0], 0.1, atol=0.03)
    assert model.share[:3].max() < 0.45 < 0.8 < model.share[3:].min()
    assert ((model.p[at] > 0.5) == toxic).mean() > 0.97


def test_held_out_toxic_texts_are_found(spark):
    r = random.Random(6)
    bad = ["moron", "idiot", "scum", "grolax", "grolaxen", "blivort", "stupid"]
    rows = []
    for i in range(900):
        words, toxic = invented(r, 40).split(), i % 6 == 0
        if toxic:
            words += r.sample(bad, 4)
        r.shuffle(words)
        rows.append((i, " ".join(words), int(toxic), "extra"))
    docs = spark.createDataFrame(rows + [(5000, None, 0, ""), (5001, "", 0, ""), (5002, "blivort grolaxum grolaxo " + rows[1][1], 1, "")],
                                 "doc_id long, text string, toxic int, score string")
    labels = docs.select("doc_id", "toxic").where("doc_id < 600").unionByName(
        spark.createDataFrame([(None, 1), (7, None)], "doc_id long, toxic int"))
    scores = {x["doc_id"]: x["score"] for x in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(scores) == 903
    right = [(scores[i] >= 0.7) == bool(toxic) for i, _, toxic, _ in rows[600:]]
    assert sum(right) >= 0.97 * len(right)
    assert scores[5000] == scores[5001] < 0.7 <= scores[5002]
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0
    assert toxicity.toxicity_scores(docs, labels.limit(0)).count() == 903
