"""Toxicity scores from weak supervision.

Many voters look at a text: lexicons of whole words and of word beginnings, found in
labelled documents and completed by a plain word list, and a voter for several
different hits.  A generative label model estimates from the votes on all documents
how often each voter is right, and how far voters merely repeat each other.  It turns
votes into the probability that a text is toxic, and a linear classifier learns
from these probabilities, which words and word beginnings tell a toxic text.  So the
classifier also knows words that no lexicon holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.common import written

# English insults that the lexicons start from.
INSULTS = ("clown", "disgusting", "dumb", "garbage", "idiot", "loser", "moron", "pathetic",
           "scum", "stupid", "trash", "ugly", "vermin", "worthless")
BEGINNINGS = (5, 6, 7)  # bytes of a word's beginning that count as a feature
LEXICONS = 8
VOTERS = LEXICONS + 3
# Documents (about) that lexicons and the classifier learn from; all are scored.
MAX_LEARNT = 20_000
MAX_FEATURES = 20_000
# A feature needs this much evidence (a log-likelihood ratio, 15 being one in 10,000 by chance).
LEAST_EVIDENCE = 15.0

_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def text_features(text: bytes) -> set[bytes]:
    """The different words of a lower-case text, and their beginnings (marked by a star)."""
    words = set(text.translate(_LETTERS).split())
    return words | {w[:n] + b"*" for w in words if len(w) > BEGINNINGS[0] for n in BEGINNINGS if len(w) >= n}


def _lower(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select("doc_id", F.lower("text").cast("binary").alias("text"), *more)


def _rows(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def telling_features(docs: DataFrame, most: int) -> DataFrame:
    """The features whose share clearly differs between toxic and other ``docs``.

    ``docs`` has ``text`` and ``p``, the probability that it is toxic.  Returns
    ``feature``, ``toxic`` and ``other`` (expected documents) and ``weight``, the log of
    the ratio of shares, for at most ``most`` features, those with most evidence first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, list[float]] = {}
        for batch in batches:
            for text, p in zip(batch["text"], batch["p"].to_pylist()):
                for f in text_features(text.as_py() or b""):
                    own = found.setdefault(f, [0.0, 0.0])
                    own[0] += p
                    own[1] += 1 - p
        keys = list(found)
        for at in range(0, len(keys), 50_000):
            part = keys[at:at + 50_000]
            yield _rows({"feature": (part, pa.binary()), "toxic": ([found[k][0] for k in part], pa.float64()),
                         "other": ([found[k][1] for k in part], pa.float64())})

    docs = written(docs.select("text", "p"), "sample")
    size = docs.agg(F.sum("p"), F.sum(1 - F.col("p"))).first()
    toxic, other = (float(x or 0) + 1 for x in size)
    share = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("other") + 0.5) / other)
    both = F.col("toxic") + F.col("other")
    evidence = 2 * sum(F.col(k) * F.log(F.greatest(F.col(k), F.lit(1e-9)) * (toxic + other) / (both * n))
                       for k, n in (("toxic", toxic), ("other", other)))
    return (docs.mapInArrow(count, "feature binary, toxic double, other double")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .where(both >= 2).withColumn("weight", share).withColumn("evidence", evidence)
            .where(F.col("evidence") >= LEAST_EVIDENCE)
            .orderBy(F.desc("evidence"), "feature").limit(most))


def lexicons(found: list[tuple[bytes, float, float]]) -> dict[bytes, int]:
    """The voter that each word and beginning belongs to, from features of labelled documents."""
    telling = [f for f, toxic, weight in found if weight > 2 and toxic >= 3]
    words = [w.encode() for w in INSULTS]
    words += [f for f in telling if not f.endswith(b"*") and f not in words][:400]
    out = {w: i % LEXICONS for i, w in enumerate(words)}
    starts = [f for f in telling if f.endswith(b"*") and not any(w.startswith(f[:-1]) for w in words[:len(INSULTS)])]
    return out | {f: LEXICONS + i % 2 for i, f in enumerate(starts[:200])}


def _vote(lexicon: dict[bytes, int]):
    """Votes of one text as a number: bit i is set if voter i says toxic."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = []
            for text in batch["text"]:
                hits = lexicon.keys() & text_features(text.as_py() or b"")
                votes.append(sum({1 << lexicon[h] for h in hits}) | (len(hits) > 2) << (VOTERS - 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(votes, pa.int32())], ["doc_id", "votes"])
    return vote


class LabelModel:
    """Accuracies and correlations of the voters, by expectation maximisation.

    ``votes`` are the different vote patterns, ``n`` how many documents have each, and
    ``known`` the number of labelled ones (other, toxic) among them.
    """

    def __init__(self, votes: np.ndarray, n: np.ndarray, known: np.ndarray, rounds: int = 30):
        self.v = (votes[:, None] >> np.arange(VOTERS) & 1).astype(float)
        self.share = np.ones(VOTERS)
        free = np.maximum(0, n - known.sum(1))
        p = np.clip((known[:, 1] + 0.5 * (self.v.sum(1) > 1)) / (known.sum(1) + 0.5), 0, 1)
        for _ in range(rounds):
            toxic, other = known[:, 1] + free * p, known[:, 0] + free * (1 - p)
            self.prior = (toxic.sum() + 1) / (n.sum() + 2)
            self.rate = np.stack([(w @ self.v + 0.1) / (w.sum() + 1) for w in (other, toxic)])
            self.share = 1 / self._repeats(np.stack([other, toxic]))
            p = self.probability()
        self.p = p

    def _repeats(self, weights: np.ndarray) -> np.ndarray:
        """How many voters each one stands for: itself, and others as far as they agree
        beyond what the label explains."""
        total = np.zeros((VOTERS, VOTERS))
        for w, rate in zip(weights, self.rate):
            d = self.v - rate
            spread = np.sqrt(np.outer(*[rate * (1 - rate) + 1e-9] * 2))
            total += (d * w[:, None]).T @ d / max(1, w.sum()) / spread * w.sum() / max(1, weights.sum())
        np.fill_diagonal(total, 1)
        return np.maximum(1, np.clip(total, 0, 1).sum(1))

    def probability(self) -> np.ndarray:
        other, toxic = (self.v @ (self.share * np.log(r)) + (1 - self.v) @ (self.share * np.log(1 - r))
                        for r in self.rate)
        return 1 / (1 + np.exp(np.clip(other - toxic + np.log(1 / self.prior - 1), -30, 30)))


def fit_linear(rows: np.ndarray, columns: np.ndarray, p: np.ndarray, size: int,
               rounds: int = 300, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on 0/1 features with soft labels.

    Feature ``columns[i]`` is present in document ``rows[i]``.  Toxic and other
    documents count the same in total.
    """
    weight = p / max(p.sum(), 1e-9) + (1 - p) / max((1 - p).sum(), 1e-9)
    w, b = np.zeros(size), 0.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for t in range(1, rounds + 1):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[columns], minlength=len(p)) + b, -30, 30)))
        off = (score - p) * weight
        slope = np.append(np.bincount(columns, off[rows], minlength=size) + decay * w, off.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        step = 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
    return w, float(b)


def _present(features: dict[bytes, int]):
    """The known features of each document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[features[f] for f in features.keys() & text_features(t.as_py() or b"")] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch["p"]], ["found", "p"])
    return find


def _score(weights: dict[bytes, float], intercept: float) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.array([sum(weights[f] for f in sorted(weights.keys() & text_features(t.as_py() or b"")))
                              for t in batch["text"]], float) + intercept
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])
    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_learnt: int = MAX_LEARNT) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic, of every document.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1) of the documents whose labels may be
    learnt from; null labels and ids are left out.  Only texts decide a score.  Null
    and empty texts get the score of a text without any telling word.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labels = written(labels.where("doc_id is not null and toxic is not null").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("double").alias("toxic")), "labels")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    share = min(1.0, max_learnt / max(1, labels.count()))
    sample = F.broadcast(labels.where(place < share * (1 << 20)))
    labelled = _lower(docs.join(sample, "doc_id"), F.col("toxic").alias("p"))
    lexicon = lexicons([(bytes(r["feature"]), r["toxic"], r["weight"])
                        for r in telling_features(labelled, 2_000).collect()])

    votes = written(_lower(docs).mapInArrow(_vote(lexicon), "doc_id long, votes int"), "votes")
    patterns = (votes.join(labels, "doc_id", "left").groupBy("votes")
                .agg(F.count("*").alias("n"), F.count_if(F.col("toxic") == 0).alias("other"),
                     F.count_if(F.col("toxic") == 1).alias("toxic"))
                .orderBy("votes").toPandas())  # at most 2 ** VOTERS rows
    if patterns.empty:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    model = LabelModel(patterns["votes"].to_numpy(), patterns["n"].to_numpy(),
                       patterns[["other", "toxic"]].to_numpy(float))
    spark = docs.sparkSession
    believed = spark.createDataFrame([(int(v), float(p)) for v, p in zip(patterns["votes"], model.p)],
                                     "votes int, p double")

    # The classifier learns from labelled documents' texts and the model's beliefs.
    taught = (votes.join(sample.select("doc_id"), "doc_id").join(F.broadcast(believed), "votes")
              .groupBy("doc_id").agg(F.max("p").alias("p")))
    taught = written(_lower(docs.join(F.broadcast(taught), "doc_id"), "p"), "taught")
    found = telling_features(taught, MAX_FEATURES).select("feature").collect()
    features = {bytes(r["feature"]): i for i, r in enumerate(found)}
    examples = taught.select("text", "p").mapInArrow(_present(features), "found array<int>, p double").toPandas()
    if examples.empty:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    rows = np.repeat(np.arange(len(examples)), [len(f) for f in examples["found"]])
    columns = np.concatenate([np.asarray(f, np.int64) for f in examples["found"]])
    w, b = fit_linear(rows, columns, examples["p"].to_numpy(), len(features))
    weights = {f: float(w[i]) for f, i in features.items() if abs(w[i]) > 1e-3}
    return _lower(docs).mapInArrow(_score(weights, b), "doc_id long, score double")
