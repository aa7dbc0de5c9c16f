"""Stages of the corpus pipeline on rows whose ids repeat or are null.

The texts are made up for the test, except for those of the sf0.01 tables.
"""

import corpus_pipeline
from leadlens.llm.queries import table

SCHEMA = "doc_id long, text string, lang string"


def kept(stage, spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA)
    return sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, folder).collect()), key=str)


def test_only_the_contaminated_row_of_an_id_goes(spark, medium):
    bench = table(spark, medium, "benchmark")
    leak = max((r["text"] for r in bench.select("text").collect()), key=len)
    rows = [(i, text, "en") for i in (1, None) for text in ("kalo miten ravo", leak)]
    assert kept(corpus_pipeline.uncontaminated, spark, rows, medium) == [(1, "kalo miten ravo"), (None, "kalo miten ravo")]


def test_one_row_of_each_group_stays(spark, medium):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a, "en"), (1, a, "en"), (2, a, "en"), (None, a, "en"), (3, b, "en"), (3, c, "en"), (None, "d e f", "en")]
    assert kept(corpus_pipeline.one_of_each_group, spark, rows, medium) == [(1, a), (3, b), (3, c), (None, "d e f")]


def test_only_the_rejected_row_of_an_id_goes(spark, medium):
    docs = table(spark, medium, "documents").select("doc_id", "text", "lang")
    good = table(spark, medium, "labels").where("quality = 1").select("doc_id")
    rows = [tuple(r) for r in docs.join(good, "doc_id").collect()]
    clean = [(None, *row[1:]) for row in rows[:20]]
    junk = [(None, f"{i}#$%|!9Q" * 40, "en") for i in range(20)]
    found = kept(corpus_pipeline.good_documents, spark, rows + clean + junk, medium)
    assert any(i is None for i, _ in found) and not {j[1] for j in junk} & {text for _, text in found}
