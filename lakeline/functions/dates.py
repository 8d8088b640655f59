"""Calendar spine, the calendar dimension and per-row time features."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """A run of consecutive days: ``days`` days starting at ``start``."""

    start: dt.date = dt.date(2024, 1, 1)
    days: int = 1825

    @property
    def end(self) -> dt.date:
        return self.start + dt.timedelta(days=self.days - 1)

    def days_column(self) -> Column:
        """Array of every calendar day, for expanding one row per day."""
        return F.sequence(F.lit(self.start), F.lit(self.end), F.expr("INTERVAL 1 DAY"))

    def contains(self, date_col: Column) -> Column:
        return date_col.between(F.lit(self.start), F.lit(self.end))

    def contains_date(self, day: dt.date) -> bool:
        return self.start <= day <= self.end


DEFAULT_CALENDAR = Calendar()

# Far-future expiry of the open version of a type 2 dimension row.
OPEN_EXPIRY = dt.date(9999, 12, 31)


def date_spine(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row per calendar day, column ``date_key``."""
    return spark.range(calendar.days, numPartitions=1).select(
        F.date_add(F.lit(calendar.start), F.col("id").cast("int")).alias("date_key"))


def dim_time(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Calendar dimension. Sunday is day 1 and Saturday day 7; weeks are ISO."""
    d = F.col("date_key")
    return date_spine(spark, calendar).select(
        d,
        F.dayofweek(d).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def time_feature_columns(date_col: str | Column = "date_key") -> list[Column]:
    """Weekday with Monday = 0, weekend flag 0/1, month, day of month, ISO week."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    weekday = F.weekday(d)
    return [
        weekday.cast("int").alias("day_of_week"),
        (weekday >= 5).cast("int").alias("is_weekend"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
    ]
