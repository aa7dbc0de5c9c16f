"""Token counts of the sections of a document.

Encoding sections one by one gives other counts than the document has, because
tokens may span their boundaries.  Here every document is encoded once, whole;
token spans are then matched with section spans, and a token that crosses a
boundary is allocated by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tokens import encode, encoder, tokenizer_dir

RULES = ("first", "largest")
_COUNTS = "doc_id long, section int, start long, end long, n_tokens long, n_crossing long"


def allocate(starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: str) -> np.ndarray:
    """The section of every token: the one between ``edges[i]`` and ``edges[i + 1]``.

    ``first``: the section that holds the token's first byte.  ``largest``: the
    one that holds most of it, the earlier one of equals.
    """
    section = np.searchsorted(edges, starts, "right") - 1
    if rule == "largest":
        last = np.searchsorted(edges, ends - 1, "right") - 1
        for t in np.flatnonzero(last > section):
            cut = np.clip(edges[section[t]:last[t] + 2], starts[t], ends[t])
            section[t] += int(np.diff(cut).argmax())
    return section


def section_token_counts(docs: DataFrame, separator: str = "\n", rule: str = "largest",
                         tokenizers: str | None = None) -> DataFrame:
    """Tokens of every section of every text; counts add up to those of the whole text.

    A section ends with the one-character ASCII ``separator``, which belongs to it, or with the text.
    ``start`` and ``end`` are character offsets; ``n_crossing`` are the tokens of
    the section that reach into another one.  An empty or null text has one empty
    section.  Repeated rows are counted as they come.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    if len(separator.encode()) != 1:
        raise ValueError("separator must be one ASCII character")
    folder = tokenizer_dir(tokenizers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = encoder(folder)[1]
        for batch in batches:
            ids, out = batch["doc_id"].to_pylist(), []
            for text in batch["text"]:
                text = text.as_py() or ""
                raw = np.frombuffer(text.encode(), np.uint8)
                ends = np.cumsum(size[encode(text, folder)])
                starts = np.r_[0, ends[:-1]] if len(ends) else ends
                edges = np.r_[0, np.flatnonzero(raw == ord(separator)) + 1, len(raw)]
                if len(edges) > 2 and edges[-2] == edges[-1]:
                    edges = edges[:-1]
                section = allocate(starts, ends, edges, rule)
                n = len(edges) - 1
                crossing = (starts < edges[section]) | (ends > edges[section + 1])
                chars = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)][edges]
                out.append((np.arange(n), chars[:-1], chars[1:], np.bincount(section, minlength=n),
                            np.bincount(section[crossing], minlength=n)))
            if not out:
                continue
            rows = np.repeat(np.arange(len(out)), [len(x[0]) for x in out])
            columns = [np.concatenate(c) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()).take(pa.array(rows)), pa.array(columns[0], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc_id", "section", "start", "end", "n_tokens", "n_crossing"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(count, _COUNTS)
