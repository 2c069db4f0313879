"""The reporting calendar and the date parts reports group on.

Facts are inner-joined to the calendar in the reports, so a row with a NULL
date or a date outside the calendar never counts. Here that join is a range
predicate on the raw date column, which Parquet can push down, plus
``trunc(date, 'month')`` for the month: no join to a date table is needed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Calendar:
    """An inclusive range of reporting days."""

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date) -> Calendar:
        start_d, end_d = _as_date(start), _as_date(end)
        if end_d < start_d:
            raise ValueError(f"calendar ends before it starts: {start_d} > {end_d}")
        return cls(start_d, end_d)

    @property
    def first_month(self) -> dt.date:
        return self.start.replace(day=1)

    @property
    def last_month(self) -> dt.date:
        return self.end.replace(day=1)

    def contains(self, day: Column) -> Column:
        """True when ``day`` lies in the calendar; NULL days never do."""
        return day.between(F.lit(self.start), F.lit(self.end))

    def months(self, spark: SparkSession) -> DataFrame:
        """One row per calendar month: ``month`` (first day) and ``month_end``.

        ``month_end`` is the month's last calendar day, which for the final
        month is the calendar's end.
        """
        return (
            spark.range(1)
            .select(
                F.explode(
                    F.sequence(
                        F.lit(self.first_month),
                        F.lit(self.last_month),
                        F.expr("interval 1 month"),
                    )
                ).alias("month")
            )
            .withColumn("month_end", F.least(F.last_day("month"), F.lit(self.end)))
        )


# The reporting calendar of the portal programme.
REPORTING_CALENDAR = Calendar.of("2024-01-01", "2026-08-08")


def month_of(day: Column) -> Column:
    """First day of the month of ``day``."""
    return F.trunc(day, "month")


def year_month(month: Column) -> Column:
    """'YYYY-MM' text of a date."""
    return F.date_format(month, "yyyy-MM")


def month_ordinal(day: Column) -> Column:
    """``year * 12 + month``: months compare and subtract as whole numbers."""
    return F.year(day) * 12 + F.month(day)


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with the date parts.

    Columns: date_key, year, month, month_name ('January'), year_month
    ('YYYY-MM'), quarter ('YYYY-Qn'), day_of_week ('Monday') and is_weekend
    (Saturday or Sunday).
    """
    cal = Calendar.of(start, end)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(cal.start), F.lit(cal.end))).alias("date_key")
    )
    d = F.col("date_key")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        year_month(d).alias("year_month"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.dayofweek(d).isin(1, 7)).alias("is_weekend"),
    )
