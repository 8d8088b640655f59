"""Gaps, payload fields, forecasts, the published star and scheduled runs, on small hand-built rows."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakeline.operators import monitoring
from lakeline.plans import ingestion, layers, published
from lakeline.tables import SCHEMAS

D, T = dt.date, dt.datetime
FACT = "date_key date, source_id string, record_count bigint"


def test_gaps_between_and_after_deliveries(spark):
    days = {"a": [0, 5, 0, 0, 7, 0], "b": [0, 0, 0, 0, 0, 0], "c": [1, 1, 1, 1, 1, 1]}
    fact = spark.createDataFrame([(D(2024, 1, i + 1), s, n) for s, ns in days.items() for i, n in enumerate(ns)], FACT)
    assert sorted(tuple(r) for r in monitoring.data_gaps(fact, D(2024, 1, 6)).collect()) == [
        ("a", D(2024, 1, 3), D(2024, 1, 4), 2, False), ("a", D(2024, 1, 6), D(2024, 1, 6), 1, True)]
    # A later delivery doesn't end a gap that lasts on the chosen day.
    assert [tuple(r) for r in monitoring.data_gaps(fact, D(2024, 1, 4)).collect()] == [("a", D(2024, 1, 3), D(2024, 1, 4), 2, True)]


def test_payload_fields_equal_brute_force(spark):
    texts = ['{"a": 1, "A": "1", "é ": null}', '{"a": "x", "b": {"c": 1}}', '{"a": 2.5, "b": [1]}', '{}', '[1]', "{broken", None,
             '{"a": true}', '{"a": 1} {"a": 1}', '{"": false, "it\'s": 1e3}']
    rows = [(t, f"s{i % 2}", T(2024, 1, 1 + i // 3), {}) for i, t in enumerate(texts * 3)]
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    times, objects = defaultdict(list), defaultdict(list)
    for text, source, at, _ in rows:
        try:
            value = json.loads(text or "")
        except ValueError:
            continue
        if isinstance(value, dict):
            objects[source].append(at)
            for key, v in value.items():
                times[source, key, kinds[type(v)]].append(at)
    want = sorted((*k, len(ts), min(ts), max(ts), sum(at > max(ts) for at in objects[k[0]])) for k, ts in times.items())
    assert sorted(tuple(r) for r in monitoring.payload_fields(spark.createDataFrame(rows, SCHEMAS["raw_records"])).collect()) == want


def test_forecast_uses_past_weekdays_only(spark):
    # Mondays bring 10 and 20 records by turns, other days 5; what comes later must not matter.
    first = D(2024, 1, 1)
    rows = [(first + dt.timedelta(days=i), "a", (10 if i % 14 else 20) if i % 7 == 0 else 5) for i in range(56)]
    rows += [(first + dt.timedelta(days=56 + i), "a", 999) for i in range(9)] + [(first, "silent", 0)]
    got = {r.date_key: r for r in monitoring.forecast_volume(spark.createDataFrame(rows, FACT), first + dt.timedelta(days=55)).collect()}
    assert sorted(got) == [first + dt.timedelta(days=56 + i) for i in range(14)]
    monday, tuesday = got[D(2024, 2, 26)], got[D(2024, 2, 27)]
    assert (monday.expected_records, monday.low, monday.high, monday.based_on_days) == (15, 5, 25, 8)
    assert (tuesday.expected_records, tuesday.low, tuesday.high) == (5, 5, 5)


@pytest.fixture
def tables(spark, tmp_path):
    """Two sources with a few deliveries, one of each outcome."""
    at = T(2024, 1, 1)
    raw = [(json.dumps({"id": 1, "source_name": s, "source_type": t}), s, at, {}) for s, t in (("a", "api"), ("b", "stream"))]
    batches = [(D(2024, 1, 1), "a", 100, 5, 10, 20, at), (D(2024, 1, 2), "b", 50, 0, 10, 20, at), (None, "a", 1, 1, 1, 1, at),
               (D(2024, 1, 1), "a", -1, 0, 1, 1, at), (D(2024, 1, 1), "A", 7, 0, 1, 1, at), (D(2020, 1, 1), "b", 3, 0, 1, 1, at)]
    spark.createDataFrame(raw, SCHEMAS["raw_records"]).write.parquet(f"{tmp_path}/raw_records.parquet")
    spark.createDataFrame(batches, SCHEMAS["metric_batches"]).write.parquet(f"{tmp_path}/metric_batches.parquet")
    return str(tmp_path)


def test_star_is_published_without_bad_deliveries_and_dashboards_read_it(spark, tables):
    lake = f"{tables}/lake"
    with pytest.raises(FileNotFoundError):
        published.refresh_dashboards(spark, tables, lake)
    got = sorted(tuple(r) for r in published.publish_daily_star(spark, tables, lake).collect())
    assert got == [("A", "unknown_source", 1, 7, 0), ("a", "negative", 1, -1, 0), ("a", "no_date", 1, 1, 1), ("a", "published", 1, 100, 5),
                   ("b", "outside_calendar", 1, 3, 0), ("b", "published", 1, 50, 0)]
    fact = layers.read_published(spark, f"{lake}/gold", "fct_daily_aggregates")
    assert fact.agg(F.sum("record_count"), F.sum("error_count"), F.count("*")).first()[:] == (150, 5, 2 * 1825)
    # Deliveries after the publication change nothing.
    spark.createDataFrame([(D(2024, 1, 3), "b", 9, 9, 1, 1, T(2024, 1, 4))], SCHEMAS["metric_batches"]) \
        .write.mode("append").parquet(f"{tables}/metric_batches.parquet")
    rows = {r.tenant: r for r in published.refresh_dashboards(spark, tables, lake, D(2024, 1, 1)).collect()}
    assert {t: (r.daily_record_count, r.daily_error_rate, r.source_uptime) for t, r in rows.items()} == {
        "ops_api": (1, 5.0, 1), "ops_stream": (1, 0.0, 1), "all_hands": (2, pytest.approx(100 * 5 / 150), 2)}


def test_scheduled_runs_handle_each_record_once_and_resume(spark, tmp_path):
    sources = [("a", "s3", "{}", None, T(2024, 1, 1)), ("b", "ftp", "{}", None, T(2024, 1, 1)), (None, "s3", "{}", None, T(2024, 1, 1))]
    raw = [("{}", "a", T(2024, 3, 1), {}), ("{}", "a", T(2024, 3, 1), {}), ("no json", "a", T(2024, 4, 1), {}),
           ("{}", "a", T(2025, 4, 1), {}), ("{}", "b", T(2024, 4, 1), {})]
    spark.createDataFrame(sources, SCHEMAS["source_registry"]).write.parquet(f"{tmp_path}/source_registry.parquet")
    spark.createDataFrame(raw, SCHEMAS["raw_records"]).write.parquet(f"{tmp_path}/raw_records.parquet")
    times = [T(2025, 1, 1), T(2026, 1, 1), T(2027, 1, 1)]
    want = [(times[0], "a", 2, 1, "ok", T(2024, 4, 1)), (times[0], "b", 0, 0, "failed", None),
            (times[1], "a", 1, 0, "ok", T(2025, 4, 1)), (times[1], "b", 0, 0, "failed", None),
            (times[2], "a", 0, 0, "ok", T(2025, 4, 1)), (times[2], "b", 0, 0, "failed", None)]
    lake = f"{tmp_path}/lake"
    # The second call starts a schedule again that stopped after two of its runs.
    for upto in (2, 3):
        got = ingestion.scheduled_ingest(spark, str(tmp_path), times[:upto], lake)
        assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[:2]) == want[:2 * upto]
    # Counts and cursors of all runs come from one reading of the ledger.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("FileScan") == 1
    assert ingestion.scheduled_ingest(spark, str(tmp_path), times[1:2], lake).count() == 2
    assert spark.read.parquet(f"{lake}/bronze").count() == 3 and spark.read.parquet(f"{lake}/dead_letters").count() == 1
