"""Silver and gold jobs over bronze records, batch metrics and change feeds."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeline.functions import dates
from lakeline.functions.dates import DEFAULT_CALENDAR, Calendar
from lakeline.operators import gold as gold_ops
from lakeline.operators import quality, scd, silver as silver_ops
from lakeline.plans import layers
from lakeline.session import new_run_dir
from lakeline.tables import load_table

log = logging.getLogger(__name__)


@dataclass
class SilverFrames:
    stg_sources: DataFrame
    stg_daily_metrics: DataFrame
    dim_sources_clean: DataFrame


@dataclass
class GoldFrames:
    dim_time: DataFrame
    dim_sources: DataFrame
    fct_daily_aggregates: DataFrame
    typed_fact: DataFrame  # the fact with each row's source_type


def silver_frames(raw: DataFrame, batches: DataFrame) -> SilverFrames:
    """The silver tables as lazy DataFrames over bronze records and batch metrics."""
    stg = silver_ops.stg_sources(raw)
    return SilverFrames(stg, silver_ops.stg_daily_metrics(batches),
                        silver_ops.dim_sources_clean(stg))


def gold_frames(spark: SparkSession, silver: SilverFrames,
                calendar: Calendar = DEFAULT_CALENDAR) -> GoldFrames:
    """The gold tables as lazy DataFrames over the silver ones."""
    sources = gold_ops.dim_sources(silver.dim_sources_clean)
    fact = gold_ops.fct_daily_aggregates(sources, silver.stg_daily_metrics, calendar)
    typed = gold_ops.fct_daily_aggregates(sources, silver.stg_daily_metrics, calendar,
                                          carry=("source_type",))
    return GoldFrames(dates.dim_time(spark, calendar), sources, fact, typed)


def load_silver(spark: SparkSession, tables_dir: str) -> SilverFrames:
    """Silver frames over the tables folder."""
    return silver_frames(load_table(spark, tables_dir, "raw_records"),
                         load_table(spark, tables_dir, "metric_batches"))


def load_gold(spark: SparkSession, tables_dir: str,
              calendar: Calendar = DEFAULT_CALENDAR) -> GoldFrames:
    """Gold frames over the tables folder."""
    return gold_frames(spark, load_silver(spark, tables_dir), calendar)


# ---- single-table jobs -------------------------------------------------------

def stg_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest bronze record of each source with its payload hash."""
    return silver_ops.stg_sources(load_table(spark, tables_dir, "raw_records"))


def dedup_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze with repeated content removed: one newest row per source and payload."""
    return silver_ops.dedup_bronze(load_table(spark, tables_dir, "raw_records"))


def duplicate_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bronze rows per source that repeat an earlier payload exactly."""
    return silver_ops.duplicate_rate(load_table(spark, tables_dir, "raw_records"))


def stg_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch metrics summed per day and source, latencies averaged."""
    return silver_ops.stg_daily_metrics(load_table(spark, tables_dir, "metric_batches"))


def latest_metric_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest metric delivery per day and source, for snapshot inputs."""
    return silver_ops.latest_metric_batch(load_table(spark, tables_dir, "metric_batches"))


def daily_batch_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fingerprint of each day's metric deliveries per source, to spot redeliveries."""
    return silver_ops.daily_batch_fingerprint(load_table(spark, tables_dir, "metric_batches"))


def dim_sources_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned source dimension from each source's newest payload."""
    return load_silver(spark, tables_dir).dim_sources_clean


def dim_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published gold source dimension."""
    return load_gold(spark, tables_dir).dim_sources


def fct_daily_aggregates(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Rebuild the daily fact in full and return the written table."""
    out = out_dir or new_run_dir(spark, "fct_daily_aggregates")
    fact = load_gold(spark, tables_dir).fct_daily_aggregates
    return layers.write_table(fact, f"{out}/fct_daily_aggregates")


def _scd(spark: SparkSession, tables_dir: str, feed: str, build) -> DataFrame:
    """Build a history from a change feed, reporting feed rows left out for a NULL date."""
    result = build(load_table(spark, tables_dir, feed))
    left_out = result.rejected.count()
    if left_out:
        log.warning("%s: %d change rows left out for a NULL effective_date", feed, left_out)
    return result.versions


def dim_customers_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 customer history."""
    return _scd(spark, tables_dir, "stg_customers", scd.dim_customers_scd2)


def dim_products_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 product history."""
    return _scd(spark, tables_dir, "stg_products", scd.dim_products_scd2)


def customer_history_collapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer history of real changes only, with unique keys."""
    return _scd(spark, tables_dir, "stg_customers", scd.customer_history_collapsed)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphaned foreign keys between silver metrics, gold dimensions and the fact."""
    silver = load_silver(spark, tables_dir)
    gold = gold_frames(spark, silver)
    checks = [
        quality.check_relationship(silver.stg_daily_metrics, "stg_daily_metrics.source_id",
                                   "source_id", gold.dim_sources, "dim_sources.source_id"),
        quality.check_relationship(silver.stg_daily_metrics, "stg_daily_metrics.date_key",
                                   "date_key", gold.dim_time, "dim_time.date_key"),
        quality.check_relationship(gold.fct_daily_aggregates, "fct_daily_aggregates.source_id",
                                   "source_id", gold.dim_sources, "dim_sources.source_id"),
    ]
    from functools import reduce
    return reduce(DataFrame.unionByName, checks)


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-source pairs where gold disagrees with its input totals."""
    silver = load_silver(spark, tables_dir)
    gold = gold_frames(spark, silver)
    return quality.reconcile_layers(silver.stg_daily_metrics, gold.fct_daily_aggregates)


# ---- layer builds -------------------------------------------------------------

SILVER_CHECKS = [
    ("stg_sources", "unique", "source_id"), ("stg_sources", "unique", "record_hash"),
    ("stg_sources", "not_null", "source_id"), ("stg_sources", "not_null", "ingested_at"),
    ("stg_daily_metrics", "unique", ("date_key", "source_id")),
    ("stg_daily_metrics", "not_null", "date_key"), ("stg_daily_metrics", "not_null", "source_id"),
    ("dim_sources_clean", "unique", "source_key"), ("dim_sources_clean", "unique", "source_id"),
    ("dim_sources_clean", "not_null", "source_key"), ("dim_sources_clean", "not_null", "source_id"),
]

GOLD_CHECKS = [
    ("fct_daily_aggregates", "not_null", "date_key"), ("fct_daily_aggregates", "not_null", "source_id"),
    ("fct_daily_aggregates", "not_null", "record_count"),
    ("fct_daily_aggregates", "not_null", "error_count"),
    ("fct_daily_aggregates", "non_negative", "record_count"),
    ("fct_daily_aggregates", "non_negative", "error_count"),
    ("dim_sources", "unique", "source_key"), ("dim_sources", "not_null", "source_key"),
    ("dim_sources", "unique", "source_id"), ("dim_sources", "not_null", "source_id"),
    ("dim_time", "unique", "date_key"), ("dim_time", "not_null", "date_key"),
    ("dim_customers_scd2", "unique", "customer_key"),
    ("dim_customers_scd2", "not_null", "customer_key"),
    ("dim_customers_scd2", "not_null", "customer_id"),
    ("dim_products_scd2", "unique", "product_key"),
    ("dim_products_scd2", "not_null", "product_key"),
    ("dim_products_scd2", "not_null", "product_id"),
]


def run_checks(tables: dict[str, DataFrame], spec: list[tuple]) -> DataFrame:
    """Run ``spec`` over ``tables``: count checks of a table share one pass."""
    parts = []
    for table, df in tables.items():
        mine = [s for s in spec if s[0] == table]
        nn = [c for _, kind, c in mine if kind == "not_null"]
        nonneg = [c for _, kind, c in mine if kind == "non_negative"]
        if nn:
            parts.append(quality.check_not_null(df, table, nn))
        if nonneg:
            parts.append(quality.check_non_negative(df, table, nonneg))
        for _, kind, c in mine:
            if kind == "unique":
                parts.append(quality.check_unique(df, table, c))
    return quality.combine(parts)


@dataclass
class LayerBuild:
    build_id: str
    layer_root: str
    checks: DataFrame
    published: bool


def build_layer(spark: SparkSession, layer_root: str, frames: dict[str, DataFrame],
                spec: list[tuple]) -> LayerBuild:
    """Write ``frames``, run the checks of ``spec`` on them, and publish all or none."""
    build_id = layers.new_build_id()
    written = {name: layers.write_table(df, f"{layer_root}/{build_id}/{name}")
               for name, df in frames.items()}
    checks = run_checks(written, spec)
    rows = checks.collect()
    checks_df = spark.createDataFrame(rows, checks.schema)
    passed = all(r["passed"] for r in rows)
    if passed:
        layers.publish(spark, layer_root, build_id)
    else:
        log.warning("layer %s build %s not published: checks failed", layer_root, build_id)
    return LayerBuild(build_id, layer_root, checks_df, passed)


def build_silver_layer(spark: SparkSession, tables_dir: str, lake_root: str) -> LayerBuild:
    """Write the silver tables, check them, and publish when every check passes."""
    s = load_silver(spark, tables_dir)
    return build_layer(spark, f"{lake_root}/silver", {
        "stg_sources": s.stg_sources, "stg_daily_metrics": s.stg_daily_metrics,
        "dim_sources_clean": s.dim_sources_clean}, SILVER_CHECKS)


def build_gold_layer(spark: SparkSession, tables_dir: str, lake_root: str,
                     silver: SilverFrames | None = None,
                     calendar: Calendar = DEFAULT_CALENDAR) -> LayerBuild:
    """Write the gold tables, check them, and publish when every check passes."""
    s = silver or load_silver(spark, tables_dir)
    g = gold_frames(spark, s, calendar)
    customers = scd.dim_customers_scd2(load_table(spark, tables_dir, "stg_customers"))
    products = scd.dim_products_scd2(load_table(spark, tables_dir, "stg_products"))
    left_out = customers.rejected.count() + products.rejected.count()
    if left_out:
        log.warning("gold build: %d change rows left out for a NULL effective_date", left_out)
    return build_layer(spark, f"{lake_root}/gold", {
        "dim_time": g.dim_time, "dim_sources": g.dim_sources,
        "fct_daily_aggregates": g.fct_daily_aggregates,
        "dim_customers_scd2": customers.versions, "dim_products_scd2": products.versions,
    }, GOLD_CHECKS)


def build_silver(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Hourly silver build; returns the check table. Publishes only when all pass."""
    root = lake_root or new_run_dir(spark, "lake")
    return build_silver_layer(spark, tables_dir, root).checks


def build_gold(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Hourly gold build; returns the check table. Publishes only when all pass."""
    root = lake_root or new_run_dir(spark, "lake")
    return build_gold_layer(spark, tables_dir, root).checks


def build_warehouse(spark: SparkSession, tables_dir: str, lake_root: str,
                    strict: bool = False) -> tuple[LayerBuild, LayerBuild | None]:
    """Silver, then gold only when silver passed its gate.

    With ``strict`` a failed gate raises ``QualityGateError`` naming the
    failed checks (after the check results are recorded); otherwise the
    layer is left unpublished and the build result says so.
    """
    s = build_silver_layer(spark, tables_dir, lake_root)
    if not s.published:
        if strict:
            quality.enforce(s.checks)
        return s, None
    g = build_gold_layer(spark, tables_dir, lake_root)
    if strict and not g.published:
        quality.enforce(g.checks)
    return s, g
