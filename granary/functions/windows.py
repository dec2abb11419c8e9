"""UTC day and month windows of catalog time spans.

A day window runs from ``d 00:00:00`` to ``d 23:59:59.000000`` inclusive, so an
instant inside the last second of a day belongs to no day, and a span that
crosses midnight belongs to both days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST_SECOND = 86399  # seconds from midnight to the end of a day window


def day_start(day: Column) -> Column:
    return F.to_timestamp(day)


def day_end(day: Column) -> Column:
    return F.to_timestamp(day) + F.expr(f"INTERVAL {LAST_SECOND} SECONDS")


def window_days(time_start: Column, time_end: Column) -> Column:
    """Array of every day whose window the span touches; empty when none.

    The first day is the day of ``time_start`` unless it lies after 23:59:59,
    in which case the next day; the last day is the day of ``time_end``.
    """
    first_date = F.to_date(time_start)
    seconds_into_day = F.unix_micros(time_start) - F.unix_micros(F.to_timestamp(first_date))
    lo = F.when(seconds_into_day > LAST_SECOND * 1_000_000, F.date_add(first_date, 1)).otherwise(first_date)
    hi = F.to_date(time_end)
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def months_touched(time_start: Column, time_end: Column) -> Column:
    """First-of-month dates of every month whose window, from its first instant
    to 23:59:59 of its last day, the span touches; empty when none."""
    start_day = F.to_date(time_start)
    in_last_second = (F.last_day(start_day) == start_day) & (
        F.unix_micros(time_start) - F.unix_micros(F.to_timestamp(start_day)) > LAST_SECOND * 1_000_000
    )
    lo = F.when(in_last_second, F.add_months(F.trunc(start_day, "month"), 1)).otherwise(
        F.trunc(start_day, "month")
    )
    hi = F.trunc(F.to_date(time_end), "month")
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )


def second_month_after(day_or_ts: Column) -> Column:
    """First instant of the second month after the month of the argument."""
    return F.to_timestamp(F.add_months(F.trunc(F.to_date(day_or_ts), "month"), 2))
