"""Date windows and named periods.

Bounds are computed once on the driver from the explicit as-of date and enter
plans as literals, so Catalyst folds them and pushes timestamp bounds into the
Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = dt.timedelta(days=1)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def days_before(d: dt.date, n: int) -> dt.date:
    return d - dt.timedelta(days=n)


def ts_literal(d: dt.date) -> Column:
    """Midnight of ``d`` as a zone-less timestamp literal."""
    return F.expr(f"TIMESTAMP_NTZ '{as_date(d).isoformat()} 00:00:00'")


def ts_moment(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal for an exact moment."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def ntz_micros(ts) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c)


def date_literal(d: dt.date) -> Column:
    return F.expr(f"DATE '{as_date(d).isoformat()}'")


def ts_on_days(ts, start: dt.date | None, end: dt.date | None) -> Column:
    """``ts`` falls on a calendar day in ``[start, end]`` (either side open if None).

    Written as raw timestamp bounds so Parquet statistics can skip row groups.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= ts_literal(start))
    if end is not None:
        cond = cond & (c < ts_literal(as_date(end) + ONE_DAY))
    return cond


def date_between(col, start: dt.date | None, end: dt.date | None) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= date_literal(start))
    if end is not None:
        cond = cond & (c <= date_literal(end))
    return cond


def month_start(d: dt.date) -> dt.date:
    return as_date(d).replace(day=1)


def previous_month(d: dt.date) -> tuple[dt.date, dt.date]:
    first = month_start(d)
    last_prev = first - ONE_DAY
    return last_prev.replace(day=1), last_prev


def week_of_month(day) -> Column:
    """Days 1-7 -> 1, 8-14 -> 2, 15-21 -> 3, 22 to month end -> 4."""
    c = F.col(day) if isinstance(day, str) else day
    return F.least(F.ceil(F.dayofmonth(c) / 7), F.lit(4)).cast("int")


def calendar_periods(as_of) -> list[tuple[str, dt.date, dt.date]]:
    """Named calendar periods relative to ``as_of``; all bounds inclusive."""
    d = as_date(as_of)
    # Python weekday: Monday 0 .. Sunday 6; weeks start on Sunday.
    since_sunday = (d.weekday() + 1) % 7
    this_sunday = d - dt.timedelta(days=since_sunday)
    lm_start, lm_end = previous_month(d)
    periods = [
        ("today", d, d),
        ("yesterday", d - ONE_DAY, d - ONE_DAY),
        ("this_week", this_sunday, d),
        ("last_week", this_sunday - dt.timedelta(days=7), this_sunday - ONE_DAY),
    ]
    for n in (7, 14, 28, 90):
        periods.append((f"last_{n}", d - dt.timedelta(days=n - 1), d))
    periods += [
        ("this_month", month_start(d), d),
        ("last_month", lm_start, lm_end),
        ("this_year", d.replace(month=1, day=1), d),
    ]
    return periods


def ad_presets(as_of, retention_days: int = 130) -> list[tuple[str, dt.date, dt.date]]:
    """Preset ranges of the ad scorecard; ``last_n`` spans n + 1 dates."""
    d = as_date(as_of)
    lm_start, lm_end = previous_month(d)
    presets = [
        ("matured", d - dt.timedelta(days=21), d - dt.timedelta(days=8)),
        ("today", d, d),
        ("yesterday", d - ONE_DAY, d - ONE_DAY),
    ]
    for n in (7, 14, 30, 90):
        presets.append((f"last_{n}", d - dt.timedelta(days=n), d))
    presets += [
        ("this_month", month_start(d), d),
        ("last_month", lm_start, lm_end),
        ("max", d - dt.timedelta(days=retention_days), d),
    ]
    return presets
