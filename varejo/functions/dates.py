"""Periods (``yyyyMM`` text), month-start dates and batch ids (``yyyyMMdd-HHmmss``)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from varejo.functions.text import _col

PERIOD_PATTERN = r"^[0-9]{6}\z"


def month_start(year, month) -> Column:
    """First day of the month from year and month texts, outer spaces ignored.

    The year must be four digits and the month one or two digits from 1 to 12;
    anything else (blank, NULL, '13', '00') gives NULL.
    """
    y = F.trim(_col(year))
    m = F.trim(_col(month))
    valid = y.rlike(r"^[0-9]{4}\z") & m.rlike(r"^[0-9]{1,2}\z") & m.try_cast("int").between(1, 12)
    text = F.concat(y, F.lit("-"), F.lpad(m, 2, "0"), F.lit("-01"))
    return F.when(valid, text.try_cast("date"))


def batch_date(batch) -> Column:
    """Date of a batch id from its first eight characters (yyyyMMdd)."""
    b = _col(batch)
    text = F.concat(F.substring(b, 1, 4), F.lit("-"), F.substring(b, 5, 2), F.lit("-"), F.substring(b, 7, 2))
    return text.try_cast("date")


def period_of(date_col) -> Column:
    """``yyyyMM`` of a date."""
    return F.date_format(_col(date_col), "yyyyMM")


def next_period_col(period) -> Column:
    """The calendar month after a ``yyyyMM`` period: 201812 -> 201901.  NULL if malformed."""
    p = _col(period)
    start = F.when(p.rlike(PERIOD_PATTERN), F.concat(F.substring(p, 1, 4), F.lit("-"), F.substring(p, 5, 2), F.lit("-01")).try_cast("date"))
    return period_of(F.add_months(start, 1))


def next_period(period: str) -> str:
    """Python form of ``next_period_col`` for a single driver-side value."""
    year, month = int(period[:4]), int(period[4:6])
    if not 1 <= month <= 12:
        raise ValueError(f"not a yyyyMM period: {period!r}")
    year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}{month:02d}"


def batch_id(run_time: datetime) -> str:
    """Batch id of a load started at ``run_time``: ``yyyyMMdd-HHmmss``."""
    return run_time.strftime("%Y%m%d-%H%M%S")
