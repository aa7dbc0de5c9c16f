"""Byte-pair encoding with a public vocabulary.

The rank file holds the same vocabulary as the JSON file that the ``tokenizers``
library reads and gives the same ids, several times faster.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The split pattern goes back step by step through a run of blanks and fails on very long
# ones, so these are encoded apart.  Only the last blank of a run can join what follows.
_LONG_RUN = 100_000
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _LONG_RUN)


def tokenizer_dir(folder: str | None = None) -> str:
    """The folder of vocabulary files: the argument, or TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def encoder(folder: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding, and the number of bytes of every id; loaded once a worker."""
    with open(os.path.join(folder, RANKS), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    size = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        size[rank] = len(token)
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks,
                             special_tokens={}), size


@lru_cache(maxsize=2)
def _unsplit(folder: str) -> tiktoken.Encoding:
    """The same vocabulary for a text that is one piece as a whole."""
    ranks = encoder(folder)[0]._mergeable_ranks
    return tiktoken.Encoding("byte_bpe_run", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


def encode(text: str, folder: str) -> np.ndarray:
    """The ids of a text of any length; strings that name special tokens are ordinary text."""
    split, parts, at = encoder(folder)[0], [], 0
    for run in _BLANKS.finditer(text) if len(text) >= _LONG_RUN else ():
        end = run.end() - (run.end() < len(text))
        parts += [split.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                  _unsplit(folder).encode_to_numpy(text[run.start():end], disallowed_special=())]
        at = end
    parts.append(split.encode_to_numpy(text[at:], disallowed_special=()))
    return np.concatenate(parts).astype("<u4", copy=False)
