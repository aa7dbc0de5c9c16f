"""DuckDB statements that state independently what some reports return.

They are used as test oracles: each ``<report>.sql`` file beside the plan
modules computes one report with plain SQL over the raw tables registered as
views under their own names.  Parameters are written ``{as_of}``-style and
filled in by :func:`statement`.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources


_HERE = "leadlens.plans"


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(_HERE).iterdir()
                  if p.name.endswith(".sql"))


def _text(name: str) -> str:
    return resources.files(_HERE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str, **params) -> str:
    """The SQL of ``name`` with its parameters filled in.

    A placeholder naming another statement (``{daily_funnel}``) is replaced by
    that statement, filled with the same parameters, so derived reports can be
    stated on top of the base ones.
    """
    values = {k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in params.items()}
    text = _text(name)
    for other in names():
        if other != name and "{" + other + "}" in text:
            values[other] = "\n".join(line for line in statement(other, **params).splitlines()
                                      if not line.startswith("--"))
    return text.format(**values)
