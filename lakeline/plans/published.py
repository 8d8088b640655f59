"""Jobs around published gold: publish the daily star, then refresh dashboards and models from it.

Each job takes the folder of a lake. Without one, it works in a new lake, in which it publishes the
daily star first.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.dates import DEFAULT_CALENDAR, Calendar, dim_time
from lakeline.operators import gold, metrics, security, silver
from lakeline.plans import analytics, layers, ml, warehouse
from lakeline.session import new_run_dir
from lakeline.tables import load_table

log = logging.getLogger(__name__)


def publish_daily_star(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                       calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Quarantine bad metric deliveries, then build, check and publish gold from the others.

    All deliveries are written to ``deliveries`` by their outcome; those other than ``published`` are
    the quarantine. Returns deliveries, records and errors per source and outcome.
    """
    root = lake_root or new_run_dir(spark, "daily_star")
    staged = f"{root}/deliveries/{layers.new_build_id()}"
    sources = layers.write_table(warehouse.load_gold(spark, tables_dir, calendar).dim_sources, f"{staged}/dim_sources")
    known = sources.select("source_id", F.lit(True).alias("_known"))
    outcome = (F.when(F.col("date_key").isNull(), "no_date")
               .when((F.col("record_count") < 0) | (F.col("error_count") < 0), "negative")
               .when(F.col("_known").isNull(), "unknown_source")
               .when(~calendar.contains(F.col("date_key")), "outside_calendar").otherwise("published"))
    deliveries = layers.write_table(
        load_table(spark, tables_dir, "metric_batches").join(known, "source_id", "left").withColumn("outcome", outcome).drop("_known"),
        f"{staged}/by_outcome", ["outcome"])
    daily = silver.stg_daily_metrics(deliveries.where("outcome = 'published'"))
    build = warehouse.build_layer(spark, f"{root}/gold", {
        "dim_time": dim_time(spark, calendar), "dim_sources": sources,
        "fct_daily_aggregates": gold.fct_daily_aggregates(sources, daily, calendar)}, warehouse.GOLD_CHECKS)
    if not build.published:
        log.warning("the daily star was not published; the last published one stays")
    return deliveries.groupBy("source_id", "outcome").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("record_count").alias("records"), F.sum("error_count").alias("errors"))


def _lake(spark: SparkSession, tables_dir: str, lake_root: str | None, job: str) -> str:
    """The given lake, or a new one with a published star."""
    if lake_root is None:
        lake_root = new_run_dir(spark, job)
        publish_daily_star(spark, tables_dir, lake_root)
    return lake_root


def refresh_dashboards(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                       as_of: dt.date = analytics.DEFAULT_AS_OF, policies: security.RowPolicyStore | None = None) -> DataFrame:
    """The shared metrics for every tenant, over the published fact rows that its policy shows.

    One pass serves all tenants. Replaces the lake's dashboard table; fails when no gold was published.
    """
    root = _lake(spark, tables_dir, lake_root, "dashboards")
    store = policies or security.default_policies()
    fact = metrics.with_source_type(layers.read_published(spark, f"{root}/gold", "fct_daily_aggregates"),
                                    layers.read_published(spark, f"{root}/gold", "dim_sources"))
    seen_by = F.array_compact(F.array(*(F.when(store.predicate(t), F.lit(t)) for t in store.tenants())))
    found = metrics.evaluate_metrics(fact.withColumn("tenant", F.explode(seen_by)), metrics.default_metrics(as_of), ["tenant"])
    rows = spark.createDataFrame([(t,) for t in store.tenants()], "tenant string").join(found, "tenant", "left").select(
        "tenant", F.lit(as_of).alias("as_of"), F.coalesce("daily_record_count", F.lit(0)).cast("long").alias("daily_record_count"),
        "daily_error_rate", "avg_processing_latency", "p99_latency", F.coalesce("source_uptime", F.lit(0)).cast("long").alias("source_uptime"))
    build = layers.new_build_id()
    written = layers.write_table(rows, f"{root}/dashboards/{build}/tenant_metrics")
    layers.publish(spark, f"{root}/dashboards", build)
    return written


def retrain_and_deploy(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Features from published gold, new fits of all models, the best one promoted, and every row scored with it.

    Returns the new version, its model type and test R², and the rows scored; no row with too few training rows.
    """
    root = _lake(spark, tables_dir, lake_root, "model_cycle")
    features = analytics.save_features(
        spark, layers.read_published(spark, f"{root}/gold", "fct_daily_aggregates"),
        layers.read_published(spark, f"{root}/gold", "dim_sources"), f"{root}/features")
    schema = "version int, model_type string, test_r2 double, rows_scored bigint"
    fitted = ml.train_all(spark, features, f"{root}/training").runs.where("artifact_path is not null")
    best = ml.best_of(fitted).collect()
    if not best:
        return spark.createDataFrame([], schema)
    registry = ml.ModelRegistry(spark, f"{root}/registry")
    registry.promote(spark.createDataFrame(best, "run_id string, model_type string, test_r2 double, artifact_path string"))
    version = registry.newest()[1]
    scored = ml.score_rows(spark, features, registry, f"{root}/scores")
    return spark.createDataFrame([(version, best[0].model_type, best[0].test_r2, scored.rows_scored)], schema)
