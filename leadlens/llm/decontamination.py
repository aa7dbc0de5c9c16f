"""Finding passages of benchmark items in documents.

Items and documents are normalised in the same way: A-Z in lower case, and words
of letters, digits and all characters beyond ASCII.  A window is ``window``
consecutive words of an item, or the whole item if it is shorter.  One
Aho-Corasick automaton holds all windows and reads every text once; matches are
mapped back to character offsets of the original text.

Null texts have no words.  Items without words match nothing.  Repeated items
and documents are handled as they come.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.common import written

# Characters of benchmark text in one automaton, which takes up to about 100 MB.
# A larger benchmark is matched in blocks, one after the other.
BLOCK_CHARS = 250_000

_STATE = "doc_id long, text binary, n_words long, hits binary, items array<string>"
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32
                for c in range(256))


def normal_words(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(_NORMAL).split()


def automaton(items: list[tuple[str | None, bytes]], window: int) -> ahocorasick.Automaton:
    """All windows of ``items`` (id, text); a match gives (number of words, ids)."""
    found: dict[str, tuple[int, set]] = defaultdict(lambda: (0, set()))
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            found.setdefault(f" {b' '.join(part).decode()} ", (len(part), set()))[1].add(item)
    out = ahocorasick.Automaton()
    for key, value in found.items():
        out.add_word(key, value)
    if found:
        out.make_automaton()
    return out


def match(words: list[bytes], patterns: ahocorasick.Automaton) -> tuple[np.ndarray, set]:
    """Which words lie in a match, and the ids of the items that match."""
    hit, ids, ends = np.zeros(len(words), bool), set(), None
    if words and len(patterns):
        for at, (n, items) in patterns.iter(f" {b' '.join(words).decode()} "):
            if ends is None:
                ends = np.cumsum([len(w.decode()) + 1 for w in words])
            last = int(np.searchsorted(ends, at))
            hit[last - n + 1:last + 1] = True
            ids |= items
    return hit, ids


def hit_spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Character spans of the original text, from the first to the last word of each run of hits."""
    if not hit.any():
        return []
    inside = np.frombuffer(text.translate(_NORMAL), np.uint8) != 32
    change = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
    runs = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
    chars = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
    return [{"start": int(chars[change[2 * a]]), "end": int(chars[change[2 * b - 1]])}
            for a, b in zip(runs[::2], runs[1::2])]


def _scan(items: list[tuple[str | None, bytes]], window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = automaton(items, window)
        for batch in batches:
            counts, hits, found = [], [], []
            for text, old, seen in zip(batch["text"], batch["hits"], batch["items"]):
                words = normal_words(text.as_py() or b"")
                hit, ids = match(words, patterns)
                if old.as_py():
                    hit |= np.unpackbits(np.frombuffer(old.as_py(), np.uint8), count=len(words)).astype(bool)
                counts.append(len(words))
                hits.append(np.packbits(hit).tobytes() if hit.any() else None)
                found.append(sorted({*(seen.as_py() or ()), *(i for i in ids if i is not None)}))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], pa.array(counts, pa.int64()),
                 pa.array(hits, pa.binary()), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "hits", "items"])
    return scan


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        number, spans = [], []
        for text, n, bits in zip(batch["text"], batch["n_words"].to_pylist(), batch["hits"]):
            bits = bits.as_py()
            hit = np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool) if bits else np.zeros(0, bool)
            number.append(int(hit.sum()))
            spans.append(hit_spans(text.as_py(), hit) if bits else [])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["n_words"], pa.array(number, pa.int64()), batch["items"],
             pa.array(spans, kind)], ["doc_id", "n_words", "n_hit", "items", "spans"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row a document: its words, those in benchmark windows, the items and the spans."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             F.col("text").cast("string").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    state = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").cast("binary").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("binary").alias("hits"),
                        F.lit(None).cast("array<string>").alias("items"))
    for b in range(blocks):
        own = [(r["item_id"], r["text"].encode()) for r in items.where(block == b).collect()]
        scan = _scan(own, window)
        if b < blocks - 1:
            state = written(state.mapInArrow(scan, _STATE), "scanned")
    # The last scan and the spans share one Python worker; two maps would keep two for each task.
    return state.mapInArrow(lambda batches: _spans(scan(batches)),
                            "doc_id long, n_words long, n_hit long, items array<string>, "
                            "spans array<struct<start: long, end: long>>")
