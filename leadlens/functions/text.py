"""Text clean-up expressions.

Java regular expressions treat ``\\s``, ``\\d`` and case folding as ASCII
unless the ``U`` flag is given, so every pattern here that must see accented
letters, no-break spaces or non-Latin digits carries ``(?U)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_NAME = "(sem nome)"  # creative key of an ad without a usable name
CREATIVE_KEY_LENGTH = 40

# A creative code: two or three digits in square brackets, e.g. "[047]".
_CREATIVE_CODE = r"(?U)(\[\d{2,3}\])"
# File suffixes left in ad names by the upload tool.
_FILE_SUFFIX = r"(?iU)\.(mp4|mov|jpg|png|jpeg)"
# "Cópia" / "Copia" marks a duplicated ad; cut it and everything after it.
_COPY_MARK = r"(?iUs)\s*C[oó]pia.*$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove surrounding white space, no-break spaces included; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def creative_key(ad_name) -> Column:
    """Base creative an ad shows, so copies and re-uploads consolidate.

    The first bracketed two- or three-digit code wins; otherwise the name
    without file suffixes and copy marks, trimmed and cut to 40 characters.
    """
    name = _col(ad_name)
    code = F.regexp_extract(name, _CREATIVE_CODE, 1)
    base = F.regexp_replace(name, _FILE_SUFFIX, "")
    base = F.regexp_replace(base, _COPY_MARK, "")
    base = F.substring(strip_unicode(base), 1, CREATIVE_KEY_LENGTH)
    return (
        F.when(name.isNull() | (name == ""), F.lit(NO_NAME))
        .when(code != "", code)
        .when(base == "", F.lit(NO_NAME))
        .otherwise(base)
    )


def is_blank(c) -> Column:
    """True for strings that are empty or white space only."""
    return strip_unicode(c) == ""
