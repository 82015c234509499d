"""Calendar functions on date columns.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
A "month key" is the integer ``yyyymm``; it is the period every daily window restarts on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str | None = None) -> Column:
    """Parse text into a date; under ANSI mode a value that does not parse fails the query."""
    c = _col(c)
    return F.to_date(c, fmt) if fmt else F.to_date(c)


def month_key(date: str | Column) -> Column:
    """Integer ``yyyymm`` of a date."""
    d = _col(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def shift_month_key(key: str | Column, months: int) -> Column:
    """Move a ``yyyymm`` key ``months`` calendar months ahead (negative moves back).

    Pure integer arithmetic over "months since year 0", so year ends roll over correctly:
    202401 shifted by -1 is 202312.
    """
    k = _col(key)
    index = F.floor(k / 100).cast("int") * 12 + (k % 100).cast("int") - 1 + F.lit(months)
    return (F.floor(index / 12).cast("int") * 100 + (index % 12).cast("int") + 1).cast("int")


def frac_of_month(date: str | Column, true_length: bool = False) -> Column:
    """Day of month over month length, rounded to 2 decimals.

    By default the length is that of the month containing the *next* day, so a month's last
    day divides by the following month's length (31 January 2023 gives 31/28 = 1.11); this is
    the published feature definition. ``true_length=True`` divides by the date's own month.
    """
    d = _col(date)
    anchor = d if true_length else F.date_add(d, 1)
    return F.round(F.dayofmonth(d) / F.dayofmonth(F.last_day(anchor)), 2)


def weekday(date: str | Column) -> Column:
    """Monday = 0 to Sunday = 6."""
    return F.weekday(_col(date)).cast("int")


def month_of_year(date: str | Column) -> Column:
    return F.month(_col(date)).cast("int")


def days_to_month_end(date: str | Column) -> Column:
    """Days left until the month's last day; 0 on that day."""
    d = _col(date)
    return F.datediff(F.last_day(d), d).cast("int")


def same_day_previous_month(date: str | Column) -> Column:
    """The date one calendar month earlier, the day clamped to that month's end.

    29, 30 and 31 March 2023 all give 28 February 2023.
    """
    return F.add_months(_col(date), -1)


def start_of_next_month(date: str | Column) -> Column:
    """Midnight (no time zone) of the 1st of the month after the date's month."""
    d = _col(date)
    return F.add_months(F.trunc(d, "month"), 1).cast("timestamp_ntz")


def day_key(date: str | Column) -> Column:
    """Day as ``yyyyMMdd`` text, the published day key."""
    return F.date_format(_col(date), "yyyyMMdd")


def audit_stamp(run_ts: str) -> Column:
    """The run time as ``yyyy-MM-dd HH:mm:ss`` text; the value is a parameter, never the clock."""
    return F.date_format(F.to_timestamp_ntz(F.lit(run_ts)), "yyyy-MM-dd HH:mm:ss")
