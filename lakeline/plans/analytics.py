"""BI jobs over the gold layer: metrics, row policies, reports, health and features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.operators import features as feat
from lakeline.operators import metrics as met
from lakeline.operators import monitoring, security
from lakeline.functions.dates import DEFAULT_CALENDAR, Calendar
from lakeline.operators.metrics import Metric
from lakeline.plans import warehouse as W
from lakeline.sources.registry import current_sources
from lakeline.session import new_run_dir
from lakeline.tables import load_table

DEFAULT_AS_OF = dt.date(2028, 12, 29)


def default_metrics_as_of(spark: SparkSession, tables_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The five shared dashboard metrics over the daily fact for one as-of day."""
    return met.metrics_as_of(W.load_gold(spark, tables_dir).fct_daily_aggregates, as_of)


def metrics_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard trend: the shared metrics per day and source type."""
    g = W.load_gold(spark, tables_dir)
    return met.metrics_by_day(g.typed_fact, g.dim_sources)


# Example user-registered metrics, evaluated per month and source type.
EXAMPLE_METRICS = [
    Metric("records", "sum(record_count)", "Records delivered"),
    Metric("errors", "sum(error_count)", "Errors reported"),
    Metric("error_rate", "try_divide(CAST(sum(error_count) AS DOUBLE), sum(record_count)) * 100",
           "Errors per 100 records"),
    Metric("silent_days", "count_if(record_count = 0)", "Source-days without records"),
    Metric("p99_max", "max(latency_p99_ms)", "Worst daily mean p99 latency"),
]


def evaluate_metrics(spark: SparkSession, tables_dir: str,
                     metrics: list[Metric] | None = None,
                     group_by: list[str] | None = None) -> DataFrame:
    """Registered metrics over the fact joined to its sources, in one pass."""
    store = met.MetricStore(metrics or EXAMPLE_METRICS)
    g = W.load_gold(spark, tables_dir)
    typed = g.typed_fact.withColumn("month", F.date_trunc("month", "date_key").cast("date"))
    return met.evaluate_metrics(typed, store.list_all(), group_by or ["month", "source_type"])


def row_security(spark: SparkSession, tables_dir: str, tenant: str = "ops_api",
                 policies: security.RowPolicyStore | None = None) -> DataFrame:
    """The fact rows a tenant's row policy allows, filtered before any aggregation."""
    g = W.load_gold(spark, tables_dir)
    rows = security.secured_fact(g.typed_fact, g.dim_sources, tenant, policies)
    return rows.select(F.lit(tenant).alias("tenant"), "date_key", "source_id", "record_count",
                       "error_count", "latency_p50_ms", "latency_p99_ms")


def ingest_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline pipeline figures and the number of sources per type."""
    g = W.load_gold(spark, tables_dir)
    return met.ingest_overview(g.fct_daily_aggregates, g.dim_sources)


def layer_counts(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Records that reached each layer on ``day`` and the day's error rate.

    Every input is filtered to the day before it is aggregated (the filters
    reach the Parquet scans, and the gold grid is built for that day only);
    the four counts meet in one aggregate over a union of tagged rows.
    """
    start = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    end = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")

    def tagged(df: DataFrame, tag: str, n, key=None) -> DataFrame:
        return df.select(F.lit(tag).alias("t"), F.col(n).cast("long").alias("n") if isinstance(n, str)
                         else n.cast("long").alias("n"),
                         (F.col(key) if key else F.lit(None)).cast("string").alias("k"))

    raw = load_table(spark, tables_dir, "raw_records")
    bronze = raw.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))
    silver = W.load_silver(spark, tables_dir)
    day_metrics = silver.stg_daily_metrics.where(F.col("date_key") == F.lit(day))
    if DEFAULT_CALENDAR.contains_date(day):
        gold = W.gold_frames(spark, silver, Calendar(day, 1)).fct_daily_aggregates
    else:
        gold = None
    dl = load_table(spark, tables_dir, "dead_letters")
    errors = dl.where((F.col("failed_at") >= start) & (F.col("failed_at") < end))
    parts = (tagged(bronze, "bronze", F.lit(1))
             .unionByName(tagged(day_metrics, "silver", "total_records"))
             .unionByName(tagged(errors, "errors", F.lit(0), "filename")))
    if gold is not None:
        parts = parts.unionByName(tagged(gold, "gold", "record_count"))
    t = F.col("t")
    totals = parts.agg(
        F.coalesce(F.sum(F.when(t == "bronze", F.col("n"))), F.lit(0)).alias("bronze"),
        F.coalesce(F.sum(F.when(t == "silver", F.col("n"))), F.lit(0)).alias("silver"),
        F.coalesce(F.sum(F.when(t == "gold", F.col("n"))), F.lit(0)).alias("gold"),
        F.count_distinct(F.when(t == "errors", F.col("k"))).alias("errors"))
    rate = met.rate(F.col("errors"), F.col("bronze") + F.col("errors"))
    layers = F.explode(F.array(*[F.struct(F.lit(name).alias("layer"), F.col(name).cast("long").alias("records"))
                                 for name in ("bronze", "silver", "gold")]))
    return totals.select(layers.alias("l"), rate.alias("error_rate")).select("l.layer", "l.records", "error_rate")


def sla_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source-days at or above 1% errors, with the streak of consecutive breaching days."""
    return met.sla_breaches(W.load_gold(spark, tables_dir).fct_daily_aggregates)


def source_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's error rate over its whole history in the fact."""
    return met.source_error_rate(W.load_gold(spark, tables_dir).fct_daily_aggregates)


def data_gaps(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stretches of days on which a source that had been delivering delivered nothing."""
    return monitoring.data_gaps(W.load_gold(spark, tables_dir).fct_daily_aggregates, as_of)


def detect_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload fields of each source with their JSON types, and how long ago each was last sent."""
    return monitoring.payload_fields(load_table(spark, tables_dir, "raw_records"))


def forecast_volume(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Expected records of each source for the 14 days after ``as_of``, from past days only."""
    return monitoring.forecast_volume(W.load_gold(spark, tables_dir).fct_daily_aggregates, as_of)


def source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered source: last ingest, records, error rate and health status."""
    regs = current_sources(load_table(spark, tables_dir, "source_registry"))
    return met.source_status(regs, load_table(spark, tables_dir, "metric_batches"))


# ---- features -------------------------------------------------------------------

def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar features of every fact row."""
    return feat.time_features(W.load_gold(spark, tables_dir).fct_daily_aggregates)


def rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 7, 14 and 30-row record-count means of every fact row."""
    return feat.rolling_mean(W.load_gold(spark, tables_dir).fct_daily_aggregates)


def rolling_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 7, 14 and 30-row error rates of every fact row."""
    return feat.rolling_error_rate(W.load_gold(spark, tables_dir).fct_daily_aggregates)


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts 1, 7 and 30 rows earlier for every fact row."""
    return feat.lag_features(W.load_gold(spark, tables_dir).fct_daily_aggregates)


def source_features(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Per-source statistics, saved as the feature set ``source_features``."""
    g = W.load_gold(spark, tables_dir)
    store = feat.FeatureStore(spark, store_root or new_run_dir(spark, "features"))
    return store.save("source_features", feat.source_features(g.typed_fact, g.dim_sources))


def save_features(spark: SparkSession, written_fact: DataFrame, sources: DataFrame, root: str) -> DataFrame:
    """Save the feature sets of a stored fact under ``root``; returns all features."""
    fact = written_fact.drop("source_type")
    store = feat.FeatureStore(spark, root)
    store.save("time_features", feat.time_features(fact))
    store.save("aggregate_features", feat.aggregate_features(fact))
    store.save("source_features", feat.source_features(written_fact, sources))
    return store.save("all_features", feat.all_features(fact))


def build_features(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Feature job: saves time, aggregate and source feature sets, returns all features.

    The fact is written once and every feature set reads it back, so the
    silver and gold plans are not recomputed per set.
    """
    root = store_root or new_run_dir(spark, "features")
    g = W.load_gold(spark, tables_dir)
    g.typed_fact.write.mode("overwrite").parquet(f"{root}/_fact")
    return save_features(spark, spark.read.parquet(f"{root}/_fact"), g.dim_sources, root)


def export_report(spark: SparkSession, tables_dir: str, tenant: str = "all_hands",
                  report_id: str = "weekly_source_volume", out_dir: str | None = None) -> DataFrame:
    """Run a saved report for a tenant on gold and write it as a CSV snapshot."""
    from lakeline.plans.reports import run_report
    g = W.load_gold(spark, tables_dir)
    return run_report(spark, report_id, tenant, {
        "fct_daily_aggregates": g.typed_fact, "dim_sources": g.dim_sources},
        out_dir or new_run_dir(spark, "reports"))
