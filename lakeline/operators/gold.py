"""Gold layer: source dimension and the zero-filled daily fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.functions.dates import DEFAULT_CALENDAR, Calendar

SOURCE_COLUMNS = ["source_key", "source_id", "source_name", "source_type", "created_at"]


def dim_sources(clean: DataFrame) -> DataFrame:
    """The published columns of the cleaned source dimension."""
    return clean.select(*SOURCE_COLUMNS)


def date_source_grid(sources: DataFrame, calendar: Calendar = DEFAULT_CALENDAR,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Every calendar day for every source.

    Each source row expands into its days where it lies, so the grid is
    generated in parallel across source partitions, with no cross join and
    no broadcast of the calendar. ``carry`` keeps further source columns.
    """
    return sources.select("source_key", "source_id", *carry,
                          F.explode(calendar.days_column()).alias("date_key"))


def fct_daily_aggregates(sources: DataFrame, daily_metrics: DataFrame,
                         calendar: Calendar = DEFAULT_CALENDAR,
                         carry: tuple[str, ...] = ()) -> DataFrame:
    """Daily fact: every calendar day times every known source.

    Measures come from the daily metrics of the same day and source; missing
    or NULL measures become 0. Metrics of unknown sources, NULL days or days
    outside the calendar drop out. The calendar filter on the metrics side
    reaches the metric scan, and the aggregate's hash partitioning on
    (date_key, source_id) is reused by the join. ``carry`` keeps source
    columns (such as ``source_type``) on each row, so consumers that group
    or filter by them need no join of the fact back to its dimension.

    The planner takes the grid for as small as the sources it grows from, and would broadcast all of it to
    every task where only days with records are asked for, so both sides are merged.
    """
    metrics = (daily_metrics
               .where(calendar.contains(F.col("date_key")))
               .select("date_key", "source_id", "total_records", "total_errors",
                       "avg_latency_p50", "avg_latency_p99"))
    grid = date_source_grid(sources, calendar, carry)
    joined = grid.hint("merge").join(metrics, ["date_key", "source_id"], "left")
    return joined.select(
        "date_key", "source_key", "source_id",
        F.coalesce("total_records", F.lit(0)).cast("long").alias("record_count"),
        F.coalesce("total_errors", F.lit(0)).cast("long").alias("error_count"),
        F.coalesce("avg_latency_p50", F.lit(0.0)).cast("double").alias("latency_p50_ms"),
        F.coalesce("avg_latency_p99", F.lit(0.0)).cast("double").alias("latency_p99_ms"),
        *carry,
    )
