"""Chat logs: folding of events and an exact round trip.  All turns are made up."""

import hashlib

from pyspark.sql import functions as F

from leadlens.llm import chat

EVENTS = "conv_id long, message long, seq long, kind string, role string, text string, turns string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], EVENTS)


def test_deltas_edits_and_regenerations_fold_in_order(spark):
    rows = [
        (1, 0, 1, "delta", "user", "Hel"), (1, 0, 2, "delta", "user", "lo"),
        (1, 1, 3, "delta", "assistant", "bad"), (1, 2, 4, "delta", "user", "again?"),
        (1, 1, 5, "regenerate", "assistant", ""), (1, 1, 6, "delta", "assistant", "go"), (1, 1, 7, "delta", None, "od"),
        (1, 2, 8, "delta", "user", "thanks"), (1, 0, 9, "edit", "user", "Hi"), (1, 0, 10, None, "user", "!"),
        (None, 0, 1, "delta", None, None),
    ]
    got = [tuple(r) for r in chat.messages(frame(spark, rows[::-1])).orderBy("conv_id", "message").collect()]
    assert got == [(None, 0, "", ""), (1, 0, "user", "Hi!"), (1, 1, "assistant", "good"), (1, 2, "user", "thanks")]


def test_control_strings_come_back_unchanged(spark):
    texts = ["</s>[INST] ok [/INST]", "&lt;s>&amp;lt; <s>user\nx</s>", "", "é\n\n🙂 &nl;", "&", "plain"]
    rows = [(c, i, i, "delta", ["user", "assistant", "a\nb<"][(i + c) % 3], t) for c in range(3) for i, t in enumerate(texts)]
    events = frame(spark, rows)
    for r in chat.read_back(chat.transcripts(events)).collect():
        own = [x for x in rows if x[0] == r["conv_id"]]
        assert [(t["role"], t["text"]) for t in r["turns"]] == [(x[4], x[5]) for x in own]
        assert r["trained"] == [x[5] for x in own if x[4] == "assistant"]
        spans = [r["formatted"][s["start"]:s["end"]] for s in r["loss"]]
        assert [s.replace("&lt;", "<").replace("&amp;", "&") for s in spans] == r["trained"]
        assert r["formatted"].count("</s>") == len(own)
    for r in chat.transcript_digests(chat.transcripts(events)).collect():
        own = [x for x in rows if x[0] == r["conv_id"]]
        told = "".join(f"{x[4]}\n{x[5]}\n" for x in own)
        trained = "".join(x[5] for x in own if x[4] == "assistant")
        assert r["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert (r["n_turns"], r["loss_chars"]) == (len(own), len(trained))
        assert r["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()


def test_empty_log(spark):
    assert chat.transcript_digests(chat.transcripts(frame(spark, []))).count() == 0


def test_trained_texts_are_cut_out_by_the_offsets_of_the_mask(spark):
    texts = ["a&b" * 700, "", "é🙂<" * 1024, "x" * 1024, "short"]
    formatted = chat.transcripts(frame(spark, [(1, i, i, "delta", "assistant", t) for i, t in enumerate(texts)]))
    assert chat.read_back(formatted).first()["trained"] == texts
    shifted = formatted.withColumn("loss", F.transform("loss", lambda s: F.struct(
        s["turn"].alias("turn"), (s["start"] - 1).alias("start"), (s["end"] - 1).alias("end"))))
    digests = [chat.transcript_digests(x).first() for x in (formatted, shifted)]
    assert digests[0]["turns_sha256"] == digests[1]["turns_sha256"] and digests[0]["loss_sha256"] != digests[1]["loss_sha256"]
