"""Shared metric definitions and their evaluation.

A metric is a named aggregate expression (SQL text or a Column) with an
optional description. Any set of metrics is evaluated in one aggregation
pass, optionally grouped by dimensions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Metric:
    name: str
    calculation: str | Column
    description: str = ""

    def column(self) -> Column:
        expr = F.expr(self.calculation) if isinstance(self.calculation, str) else self.calculation
        return expr.alias(self.name)


class MetricStore:
    """Named metrics; registering a name again replaces its definition."""

    def __init__(self, metrics: list[Metric] | None = None):
        self._metrics: dict[str, Metric] = {}
        for m in metrics or []:
            self.register(m)

    def register(self, metric: Metric) -> None:
        self._metrics[metric.name] = metric

    def get(self, name: str) -> Metric | None:
        return self._metrics.get(name)

    def list_all(self) -> list[Metric]:
        return list(self._metrics.values())


def evaluate_metrics(df: DataFrame, metrics: list[Metric],
                     group_by: list[str | Column] | None = None) -> DataFrame:
    """All ``metrics`` over ``df`` in one aggregation, per ``group_by`` group."""
    cols = [m.column() for m in metrics]
    return df.groupBy(*(group_by or [])).agg(*cols)


def rate(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * 100.0


def default_metrics(as_of: dt.date) -> list[Metric]:
    """The five dashboard metrics over the daily fact.

    ``daily_record_count`` counts fact rows dated ``as_of``; the others
    cover every day they are given.
    """
    day = as_of.isoformat()
    return [
        Metric("daily_record_count", f"count_if(date_key = DATE'{day}')",
               "Fact rows dated the as-of day"),
        Metric("daily_error_rate", rate(F.sum("error_count"), F.sum("record_count")),
               "Errors per 100 records"),
        Metric("avg_processing_latency", "avg(latency_p50_ms)", "Mean p50 latency in ms"),
        Metric("p99_latency", "avg(latency_p99_ms)", "Mean p99 latency in ms"),
        Metric("source_uptime", "count(DISTINCT CASE WHEN record_count > 0 THEN source_id END)",
               "Sources that delivered records"),
    ]


def metrics_as_of(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """The five dashboard metrics over the fact as one row for the as-of day."""
    out = evaluate_metrics(fact, default_metrics(as_of))
    return out.select(F.lit(as_of).alias("as_of"),
                      F.col("daily_record_count").cast("long"), "daily_error_rate",
                      "avg_processing_latency", "p99_latency",
                      F.col("source_uptime").cast("long"))


def with_source_type(fact: DataFrame, sources: DataFrame) -> DataFrame:
    """The fact with its source type; a no-op for a fact that already carries it."""
    if "source_type" in fact.columns:
        return fact
    return fact.join(sources.select("source_id", "source_type"), "source_id", "left")


def metrics_by_day(fact: DataFrame, sources: DataFrame) -> DataFrame:
    """Dashboard trend: metrics per (date_key, source_type).

    The fact has one row per (date_key, source_id), so within a day every
    source appears once and active sources are a conditional count rather
    than a distinct count.
    """
    typed = with_source_type(fact, sources)
    return (typed.groupBy("date_key", "source_type")
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.sum("record_count").cast("long").alias("records"),
                 rate(F.sum("error_count"), F.sum("record_count")).alias("error_rate"),
                 F.avg("latency_p50_ms").alias("avg_latency_p50"),
                 F.avg("latency_p99_ms").alias("avg_latency_p99"),
                 F.count_if(F.col("record_count") > 0).cast("long").alias("active_sources")))


def source_error_rate(fact: DataFrame) -> DataFrame:
    """Per source, errors per 100 records over all history; 0 without records."""
    r, e = F.sum("record_count"), F.sum("error_count")
    return fact.groupBy("source_id").agg(
        F.when(r > 0, e.cast("double") / r * 100.0).otherwise(F.lit(0.0)).alias("error_rate"))


def ingest_overview(fact: DataFrame, sources: DataFrame) -> DataFrame:
    """Headline totals of the fact and source counts by type, one row.

    The fact's totals and the per-type source counts meet in one global
    aggregate over a union of tagged rows, with no join. The type map has
    one entry per distinct source type.
    """
    by_type = sources.groupBy("source_type").agg(F.count(F.lit(1)).alias("n"))
    rows = (fact.select(F.col("record_count").alias("r"), F.col("error_count").alias("e"),
                        F.col("latency_p50_ms").alias("lat"),
                        F.lit(None).cast("string").alias("t"), F.lit(None).cast("long").alias("n"))
            .unionByName(by_type.select(F.lit(None).cast("long").alias("r"),
                                        F.lit(None).cast("long").alias("e"),
                                        F.lit(None).cast("double").alias("lat"),
                                        F.col("source_type").alias("t"), F.col("n").cast("long"))))
    r, e = F.sum("r"), F.sum("e")
    entries = F.filter(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("t", "n"))),
                       lambda x: x["t"].isNotNull())
    return rows.agg(
        r.cast("long").alias("total_records"), e.cast("long").alias("error_count"),
        F.when(r > 0, e.cast("double") / r * 100.0).otherwise(F.lit(0.0)).alias("error_rate"),
        F.avg("lat").alias("avg_latency_ms"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("sources"),
        F.map_from_entries(entries).cast("map<string,bigint>").alias("sources_by_type"))


def sla_breaches(fact: DataFrame, threshold_pct: float = 1.0) -> DataFrame:
    """Source-days at or above ``threshold_pct`` errors, with breach streaks.

    A streak counts consecutive calendar days of breaches up to the row; a
    day without records ends it. Consecutive days are found as islands:
    date minus row number is constant along a run of consecutive days.
    """
    active = fact.where(F.col("record_count") > 0).select(
        "date_key", "source_id",
        (F.col("error_count").cast("double") / F.col("record_count") * 100.0).alias("error_rate"))
    breaches = active.where(F.col("error_rate") >= threshold_pct)
    w = Window.partitionBy("source_id").orderBy("date_key")
    island = F.date_sub(F.col("date_key"), F.row_number().over(w))
    with_island = breaches.withColumn("_island", island)
    w2 = Window.partitionBy("source_id", "_island").orderBy("date_key")
    return with_island.select("date_key", "source_id", "error_rate",
                              F.row_number().over(w2).cast("int").alias("streak"))


def source_status(registrations: DataFrame, batches: DataFrame,
                  healthy_below_pct: float = 1.0) -> DataFrame:
    """Per registered source: last ingest, records, error rate and health."""
    stats = batches.groupBy("source_id").agg(
        F.max("ingested_at").alias("last_ingested"),
        F.sum("record_count").cast("long").alias("_records"),
        F.sum("error_count").cast("long").alias("_errors"))
    joined = registrations.select("source_id", "source_type").join(stats, "source_id", "left")
    records = F.coalesce(F.col("_records"), F.lit(0)).cast("long")
    err_rate = F.when(records != 0, F.col("_errors").cast("double") / records * 100.0)
    status = (F.when(F.col("_records").isNull() | (records == 0), F.lit("no_data"))
              .when(err_rate < healthy_below_pct, F.lit("healthy"))
              .otherwise(F.lit("unhealthy")))
    return joined.select("source_id", "source_type", "last_ingested",
                         records.alias("record_count"), err_rate.alias("error_rate"),
                         status.alias("status"))
