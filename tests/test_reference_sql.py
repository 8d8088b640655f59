"""Each query with a reference SQL file must give the same rows as DuckDB."""

import pytest

from lakeline.plans import analytics, ingestion, ml, streams, warehouse
from tests.helpers import SQL_DIR, assert_same, duck, reference_sql

QUERIES = {
    **{n: getattr(warehouse, n) for n in [
        "fct_daily_aggregates", "stg_daily_metrics", "stg_sources", "dim_sources_clean", "dim_sources",
        "dim_customers_scd2", "dim_products_scd2", "customer_history_collapsed", "latest_metric_batch",
        "daily_batch_fingerprint", "dedup_bronze", "duplicate_rate", "build_silver", "build_gold", "check_relationships",
        "reconcile_layers"]},
    **{n: getattr(analytics, n) for n in [
        "default_metrics_as_of", "metrics_by_day", "row_security", "export_report", "ingest_overview",
        "layer_counts", "sla_breaches", "source_error_rate", "source_features", "source_status",
        "build_features", "time_features", "rolling_mean", "rolling_error_rate", "lag_features"]},
    **{n: getattr(ingestion, n) for n in [
        "register_sources", "read_source", "validate_records", "record_filter", "ingest_run",
        "ingest_run_summary", "quarantine_batch", "advance_watermark", "late_rows_behind_cursor",
        "dlq_read", "batch_metrics", "object_scan", "incremental_files", "kafka_decode",
        "replay_dead_letters", "dead_letter_summary"]},
    "stream_ingest": streams.stream_ingest,
    **{n: getattr(ml, n) for n in [
        "training_set", "train_test_split", "numeric_features", "best_run", "monitor_model",
        "detect_drift"]},
}

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem in QUERIES)


def test_every_reference_sql_has_a_query():
    stems = {p.stem for p in SQL_DIR.glob("*.sql")}
    assert stems <= set(QUERIES), stems - set(QUERIES)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, request, folder, name):
    sf = request.getfixturevalue(folder)
    df = QUERIES[name](spark, sf)
    if name == "export_report":
        # The snapshot reads back from CSV; compare the all-hands report.
        df = analytics.export_report(spark, sf, tenant="all_hands")
    assert_same(df, duck(sf), reference_sql(name))
