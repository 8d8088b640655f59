"""Plan shape: no Python per row, no unpartitioned windows, no cross joins, pushdown."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from lakeline.functions import payload
from lakeline.operators import gold, metrics, monitoring
from lakeline.plans import analytics, ingestion, ml, warehouse
from lakeline.tables import SCHEMAS, load_table

QUERIES = {
    "fct_daily_aggregates": lambda s, d: warehouse.load_gold(s, d).fct_daily_aggregates,
    "stg_sources": warehouse.stg_sources,
    "dedup_bronze": warehouse.dedup_bronze,
    "dim_customers_scd2": warehouse.dim_customers_scd2,
    "customer_history_collapsed": warehouse.customer_history_collapsed,
    "check_relationships": warehouse.check_relationships,
    "reconcile_layers": warehouse.reconcile_layers,
    "metrics_by_day": analytics.metrics_by_day,
    "default_metrics_as_of": analytics.default_metrics_as_of,
    "ingest_overview": analytics.ingest_overview,
    "layer_counts": analytics.layer_counts,
    "sla_breaches": analytics.sla_breaches,
    "rolling_mean": analytics.rolling_mean,
    "row_security": analytics.row_security,
    "validate_records": ingestion.validate_records,
    "batch_metrics": ingestion.batch_metrics,
    "object_scan": ingestion.object_scan,
    "json_scan": ingestion.json_scan,
    "csv_scan": lambda s, d: __import__("lakeline.sources.files", fromlist=["x"]).csv_scan(
        s.read.parquet(f"{d}/object_files.parquet")),
    "kafka_decode": ingestion.kafka_decode,
    "train_test_split": ml.train_test_split,
    "monitor_input": lambda s, d: ml.drift_alerts(s.read.parquet(f"{d}/scored_records.parquet")),
}


def window_arguments(plan: str) -> list[str]:
    blocks = plan.split("\n\n")
    return [[ln for ln in b.splitlines() if ln.startswith("Arguments:")][0]
            for b in blocks if re.match(r"\(\d+\) Window\s*\n", b)]


def top_level_groups(args: str) -> int:
    depth, groups = 0, 0
    for ch in args[len("Arguments:"):]:
        if ch in "[(":
            if depth == 0 and ch == "[":
                groups += 1
            depth += 1
        elif ch in "])":
            depth -= 1
    return groups


def test_the_window_check_catches_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("g", F.col("id") % 3)
    unpartitioned = window_arguments(plan_text(df.withColumn("r", F.row_number().over(Window.orderBy("id")))))
    partitioned = window_arguments(plan_text(
        df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("id")))))
    assert [top_level_groups(a) for a in unpartitioned] == [2]
    assert [top_level_groups(a) for a in partitioned] == [3]


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, sf001, name):
    plan = plan_text(QUERIES[name](spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)
    for args in window_arguments(plan):
        # A partitioned window lists [functions], [partition keys], [order keys];
        # an unpartitioned one omits the partition keys.
        assert top_level_groups(args) == 3, (name, args)


def test_newest_row_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_text(warehouse.stg_sources(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(analytics.layer_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThanOrEqual(ingested_at" in plan
    fact_plan = plan_text(warehouse.load_gold(spark, sf001).fct_daily_aggregates)
    assert "LessThanOrEqual(date_key,2028-12-29)" in fact_plan
    assert "ReadSchema: struct<source_id:string,ingested_at:timestamp_ntz,metadata" in fact_plan \
        or "ReadSchema: struct<data:string,source_id:string" in fact_plan


def test_newest_record_join_spreads_a_hot_source_by_time(spark, sf001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(warehouse.stg_sources(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    exchanges = [ln for ln in plan.splitlines() if "hashpartitioning(" in ln]
    assert any("source_id" in ln and "ingested_at" in ln for ln in exchanges), exchanges


def test_gaps_do_not_broadcast_every_day_of_every_source(spark):
    plan = plan_text(monitoring.data_gaps(small_fact(spark), dt.date(2024, 12, 31)))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_breaches_do_not_broadcast_every_day_of_every_source(spark):
    plan = plan_text(metrics.sla_breaches(small_fact(spark)))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_a_run_reads_its_staged_records_once_to_count_them(spark, tmp_path):
    # Records made up for the test: some with a position in a topic, some without, some with one that says nothing.
    at = [dt.datetime(2024, 3, d) for d in range(1, 5)]
    rows = [("t", None, at[0], ("x", 0, 7)), ("t", "bad", at[1], ("x", 0, 5)), ("t", None, at[2], ("x", 1, 2)), ("t", None, at[3], None),
            ("n", "bad", at[0], (None, None, None)), ("f", None, at[1], None), ("f", None, at[1], None), (None, "bad", at[0], None)]
    schema = f"source_id string, error string, ingested_at timestamp_ntz, position {ingestion.POSITION}"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/staged")
    counts = ingestion.staged_counts(spark.read.parquet(f"{tmp_path}/staged"))
    found = {r.source_id: (r.accepted, r.rejected, r.newest, r.offsets and [tuple(o) for o in r.offsets]) for r in counts.collect()}
    assert found == {"t": (3, 1, at[3], [("x", 0, 5, 7, 1, 1), ("x", 1, 2, 2, 1, 0)]), "n": (0, 1, at[0], [(None, None, None, None, 0, 1)]),
                     "f": (2, 0, at[1], None), None: (0, 1, at[0], None)}
    assert len(re.findall(r"\(\d+\) Scan parquet", plan_text(counts))) == 1


def test_a_text_field_parses_its_payload_once(spark):
    # Payloads made up for the test, including broken JSON.
    cases = {'{"k":"x"}': "x", '{"k":1}': "1", '{"k":null}': None, "{}": None, '[{"k":"x"}]': None, '"k"': None, '{"k":"x"} y': None}
    rows = spark.createDataFrame([(c,) for c in cases], "data string")
    found = rows.select("data", payload.field_text(payload.parse("data"), "k").alias("k"))
    assert dict(found.collect()) == cases
    parsed_once = plan_text(rows.select(payload.parse("data").alias("v"))).count("parseJson")
    assert plan_text(found).count("parseJson") == parsed_once > 0


def test_the_record_filter_and_validation_share_parsed_payloads(spark, tmp_path):
    # Sources and payloads made up for the test, including broken JSON and a payload that is missing.
    day = dt.datetime(2024, 3, 1)
    payloads = ['{"id": 1, "status": "closed"}', '{"status": "closed"}', '{"id": 1, "status": "new"}', '{"status": "new"}', '["closed"]', "{", None]
    raw = [(p, s, day, {}) for s in ("a", "unknown", None) for p in payloads] + [(payloads[0], "a", day, {})]
    spark.createDataFrame(raw, SCHEMAS["raw_records"]).write.parquet(f"{tmp_path}/raw_records.parquet")
    regs = [("a", "s3", "{}", schema, day + dt.timedelta(days=n)) for n, schema in enumerate(("order_v1", "metric_v2"))]
    spark.createDataFrame(regs, SCHEMAS["source_registry"]).write.parquet(f"{tmp_path}/source_registry.parquet")
    counts = lambda *predicate: {r.source_id: tuple(r)[1:] for r in ingestion.record_filter(spark, str(tmp_path), *predicate).collect()}
    assert counts() == {"a": (3, 0, 5), "unknown": (2, 2, 3), None: (2, 2, 3)}
    assert counts(F.col("data").contains("new")) == {"a": (6, 0, 2), "unknown": (5, 2, 0), None: (5, 2, 0)}
    assert parse_calls(spark, lambda: ingestion.record_filter(spark, str(tmp_path))) == parse_calls(
        spark, lambda: load_table(spark, str(tmp_path), "raw_records").select(payload.parse("data"))) > 0


def parse_calls(spark, query):
    """How often the generated code of ``query`` parses JSON for a row."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            query().explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return len(re.findall(r"^/\* \d+ \*/.*\.parseJson\(", buf.getvalue(), re.M))


def small_fact(spark):
    sources = spark.range(3).select(F.col("id").alias("source_key"), F.col("id").cast("string").alias("source_id"))
    daily = spark.range(3).select(
        F.lit(dt.date(2024, 3, 1)).alias("date_key"), F.col("id").cast("string").alias("source_id"), F.lit(5).alias("total_records"),
        F.lit(1).alias("total_errors"), F.lit(1.0).alias("avg_latency_p50"), F.lit(2.0).alias("avg_latency_p99"))
    return gold.fct_daily_aggregates(sources, daily)
