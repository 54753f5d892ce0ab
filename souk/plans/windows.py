"""Date windows of the dashboard, resolved from an explicit as-of date.

Pure functions on ``datetime.date`` values: nothing reads the wall clock, so a
report for a given as-of date is reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

DEFAULT_AS_OF = dt.date(2026, 6, 30)

Range = tuple[dt.date | None, dt.date | None]


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def prev_month(d: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month before ``d``'s month."""
    last = month_start(d) - dt.timedelta(days=1)
    return last.replace(day=1), last


def days_in_month(d: dt.date) -> int:
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return (nxt - dt.timedelta(days=1)).day


def year_back(d: dt.date) -> dt.date:
    """Same day one year earlier; 29 February becomes 28 February."""
    if d.month == 2 and d.day == 29:
        return d.replace(year=d.year - 1, day=28)
    return d.replace(year=d.year - 1)


PRESET_DAYS = {"last_7_days": 6, "last_15_days": 14, "last_3_months": 90,
               "last_6_months": 180, "last_1_year": 365}


@dataclass(frozen=True)
class Windows:
    """Current window and comparison window (``None`` = empty)."""

    current: Range
    previous: Range | None


def resolve(as_of=None, preset: str | None = None, start=None, end=None,
            compare_start=None, compare_end=None) -> Windows:
    """Resolve the dashboard's window and its comparison window.

    Presets count back from ``as_of``; without a preset, ``start`` and ``end``
    bound the window where given. The comparison window is the explicit
    compare range, else the same number of days just before an explicit
    start..end, else empty.
    """
    as_of = as_date(as_of) or DEFAULT_AS_OF
    start, end = as_date(start), as_date(end)
    compare_start, compare_end = as_date(compare_start), as_date(compare_end)
    one = dt.timedelta(days=1)
    if preset == "yesterday":
        current: Range = (as_of - one, as_of - one)
    elif preset == "last_month":
        current = prev_month(as_of)
    elif preset in PRESET_DAYS:
        current = (as_of - dt.timedelta(days=PRESET_DAYS[preset]), as_of)
    elif preset:
        raise ValueError(f"unknown date preset {preset!r}")
    else:
        current = (start, end)
    if compare_start and compare_end:
        previous: Range | None = (compare_start, compare_end)
    elif start and end:
        length = (end - start).days + 1
        prev_end = start - one
        previous = (prev_end - dt.timedelta(days=length - 1), prev_end)
    else:
        previous = None
    return Windows(current, previous)
