"""Small hand-built inputs with values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeline.functions import dates, hashing
from lakeline.functions.dates import Calendar
from lakeline.operators import features as feat
from lakeline.operators import gold, metrics, quality, scd, scoring, silver

D = dt.date
CAL3 = Calendar(D(2024, 1, 1), 3)
METRIC_SCHEMA = ("date_key date, source_id string, record_count bigint, error_count bigint, "
                 "latency_p50_ms int, latency_p99_ms int, ingested_at timestamp_ntz")


@pytest.fixture(scope="module")
def small_gold(spark):
    ts = dt.datetime(2024, 1, 5)
    batches = spark.createDataFrame([
        (D(2024, 1, 1), "a", 100, 5, 10, 100, ts), (D(2024, 1, 1), "a", 50, 0, 20, 200, ts),
        (D(2024, 1, 3), "a", 30, 3, 40, 400, ts), (D(2024, 1, 2), "b", 20, 0, None, None, ts),
        (D(2024, 1, 2), "unknown", 9, 9, 1, 1, ts), (D(2023, 12, 31), "a", 7, 0, 1, 1, ts),
    ], METRIC_SCHEMA)
    sources = spark.createDataFrame([(s,) for s in "abc"], "source_id string").select(
        hashing.surrogate_key("source_id").alias("source_key"), "source_id")
    daily = silver.stg_daily_metrics(batches)
    fact = gold.fct_daily_aggregates(sources, daily, CAL3).cache()
    return batches, daily, sources, fact


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_fact_is_zero_filled_grid(small_gold):
    _, _, _, fact = small_gold
    got = rows_by(fact, "source_id", "date_key")
    assert len(got) == 9
    a1 = got[("a", D(2024, 1, 1))]
    assert (a1.record_count, a1.error_count, a1.latency_p50_ms, a1.latency_p99_ms) == (150, 5, 15, 150)
    a3 = got[("a", D(2024, 1, 3))]
    assert (a3.record_count, a3.error_count, a3.latency_p50_ms, a3.latency_p99_ms) == (30, 3, 40, 400)
    b2 = got[("b", D(2024, 1, 2))]
    assert (b2.record_count, b2.error_count, b2.latency_p50_ms, b2.latency_p99_ms) == (20, 0, 0, 0)
    zeros = [r for r in got.values() if r.record_count == 0 and r.error_count == 0]
    assert len(zeros) == 6


def test_surrogate_key_of_a(small_gold):
    _, _, sources, _ = small_gold
    assert rows_by(sources, "source_id")[("a",)].source_key == "0cc175b9c0f1b6a831c399e269772661"


def test_reconcile_reports_dropped_inputs(small_gold):
    _, daily, _, fact = small_gold
    diff = quality.reconcile_layers(daily, fact).collect()
    assert sorted((r.source_id, r.date_key) for r in diff) == [("a", D(2023, 12, 31)), ("unknown", D(2024, 1, 2))]
    assert all(r.gold_records is None for r in diff)


def test_rolling_and_lag_features(small_gold):
    _, _, _, fact = small_gold
    f = rows_by(feat.all_features(fact), "source_id", "date_key")
    a = [f[("a", D(2024, 1, d))] for d in (1, 2, 3)]
    assert [r.record_count_rolling_7d_mean for r in a] == [150, 75, 60]
    assert [round(r.error_rate_rolling_7d, 6) for r in a] == [3.333333, 3.333333, 4.444444]
    assert [r.record_count_lag_1 for r in a] == [None, 150, 0]
    assert all(f[("c", D(2024, 1, d))].error_rate_rolling_30d == 0 for d in (1, 2, 3))


def test_source_statistics(small_gold):
    _, _, sources, fact = small_gold
    s = rows_by(feat.source_features(fact, sources.withColumn("source_type", F.lit("api"))), "source_id")
    a = s[("a",)]
    assert (a.total_records, a.avg_records) == (180, 60)
    assert round(a.std_records, 6) == 79.372539
    assert round(a.avg_latency_p50, 6) == 18.333333


def test_default_metrics_as_of_day_three(small_gold):
    _, _, _, fact = small_gold
    r = metrics.metrics_as_of(fact, D(2024, 1, 3)).first()
    assert r.daily_record_count == 3
    assert r.daily_error_rate == pytest.approx(4.0)
    assert r.avg_processing_latency == pytest.approx(6.111111, abs=1e-6)
    assert r.p99_latency == pytest.approx(61.111111, abs=1e-6)
    assert r.source_uptime == 2


def test_metric_store_replaces_by_name():
    store = metrics.MetricStore()
    store.register(metrics.Metric("x", "sum(a)"))
    store.register(metrics.Metric("x", "max(a)"))
    assert store.get("x").calculation == "max(a)"
    assert store.get("missing") is None
    assert len(store.list_all()) == 1


CUSTOMER_SCHEMA = "customer_id bigint, name string, email string, address string, effective_date date"


@pytest.fixture(scope="module")
def aba_feed(spark):
    rows = [(1, "n", "e", "A", D(2024, 1, 1)), (1, "n", "e", "A", D(2024, 1, 1)),
            (1, "n", "e", "B", D(2024, 2, 1)), (1, "n", "e", "A", D(2024, 3, 1)),
            (1, "n", "e", "A", D(2024, 4, 1)), (2, "m", None, None, None)]
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def test_scd2_history_aba(aba_feed):
    res = scd.dim_customers_scd2(aba_feed)
    got = sorted((r.address, r.effective_date, r.expiry_date, r.is_current) for r in res.versions.collect())
    assert got == sorted([
        ("A", D(2024, 1, 1), D(2024, 2, 1), False), ("B", D(2024, 2, 1), D(2024, 3, 1), False),
        ("A", D(2024, 3, 1), D(2024, 4, 1), False), ("A", D(2024, 4, 1), D(9999, 12, 31), True)])
    assert res.versions.select("customer_key").distinct().count() == 2
    assert res.rejected.count() == 1


def test_collapsed_history_merges_restatements(aba_feed):
    res = scd.customer_history_collapsed(aba_feed)
    got = sorted((r.address, r.effective_date, r.expiry_date, r.is_current) for r in res.versions.collect())
    assert got == [("A", D(2024, 1, 1), D(2024, 2, 1), False), ("A", D(2024, 3, 1), D(9999, 12, 31), True),
                   ("B", D(2024, 2, 1), D(2024, 3, 1), False)]
    assert res.versions.select("version_key").distinct().count() == 3


def test_change_hash_skips_nulls(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("ab", None, "c")], "x string, y string, z string")
    hashes = {r[0] for r in df.select(hashing.change_hash("x", "y", "z")).collect()}
    assert hashes == {"900150983cd24fb0d6963f7d28e17f72"}


def test_scd2_same_day_ties_are_ordered_by_attributes(spark):
    rows = [(1, "z", "e", "A", D(2024, 1, 1)), (1, None, "e", "A", D(2024, 1, 1)), (1, "b", "e", "A", D(2024, 1, 1))]
    res = scd.dim_customers_scd2(spark.createDataFrame(rows, CUSTOMER_SCHEMA)).versions
    current = [r.name for r in res.collect() if r.is_current]
    assert current == ["z"]


def test_calendar_conventions(spark):
    cal = dates.dim_time(spark, Calendar(D(2024, 1, 6), 360))
    got = rows_by(cal, "date_key")
    assert got[(D(2024, 1, 6),)].day_of_week == 7 and got[(D(2024, 1, 6),)].is_weekend
    assert got[(D(2024, 1, 7),)].day_of_week == 1 and got[(D(2024, 1, 7),)].is_weekend
    assert got[(D(2024, 12, 30),)].day_of_week == 2 and not got[(D(2024, 12, 30),)].is_weekend
    df = spark.createDataFrame([(D(2024, 1, 6),), (D(2024, 1, 7),), (D(2024, 12, 30),)], "date_key date")
    tf = {r.date_key: r for r in df.select("date_key", *dates.time_feature_columns()).collect()}
    assert [tf[d].day_of_week for d in (D(2024, 1, 6), D(2024, 1, 7), D(2024, 12, 30))] == [5, 6, 0]
    assert [tf[d].is_weekend for d in (D(2024, 1, 6), D(2024, 1, 7), D(2024, 12, 30))] == [1, 1, 0]
    assert [tf[d].week_of_year for d in (D(2024, 1, 6), D(2024, 1, 7), D(2024, 12, 30))] == [1, 1, 1]


def test_sla_streaks(spark):
    rows = [(D(2024, 1, d), "s", 100, e, 0.0, 0.0) for d, e in
            [(1, 5), (2, 5), (3, 0), (4, 2), (5, 3), (7, 1)]]
    fact = spark.createDataFrame(rows, "date_key date, source_id string, record_count bigint, "
                                       "error_count bigint, latency_p50_ms double, latency_p99_ms double")
    got = {r.date_key.day: r.streak for r in metrics.sla_breaches(fact).collect()}
    assert got == {1: 1, 2: 2, 4: 1, 5: 2, 7: 1}


def test_prediction_statistics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 3.0), (4.0, 6.0)], "prediction double, actual double")
    r = scoring.prediction_stats(df.withColumn("g", F.lit(1)), ["g"]).first()
    assert r.mean_prediction == pytest.approx(2.5)
    assert r.std_prediction == pytest.approx(1.118034, abs=1e-6)
    assert (r.mae, r.mse) == (pytest.approx(0.75), pytest.approx(1.25))
    assert r.rmse == pytest.approx(1.118034, abs=1e-6)
    assert r.r2 == pytest.approx(0.607843, abs=1e-6)


def test_drift_thresholds(spark):
    # (baseline, current) prediction means for four sources, one row each period.
    pairs = {"up20": (10, 12), "up10": (10, 11), "zero": (0, 5), "neg": (-10, -20)}
    rows = []
    for s, (b, c) in pairs.items():
        rows += [(s, D(2024, 5, 1), float(b)), (s, D(2028, 5, 1), float(c))]
    df = spark.createDataFrame(rows, "source_id string, date_key date, prediction double")
    year = F.year("date_key")
    flagged = {(r.source_id, r.metric) for r in scoring.detect_drift(df, year == 2024, year == 2028).collect()}
    assert flagged == {("up20", "mean")}
    flagged_abs = {(r.source_id, r.metric) for r in
                   scoring.detect_drift(df, year == 2024, year == 2028, absolute_baseline=True).collect()}
    assert flagged_abs == {("up20", "mean"), ("neg", "mean")}


def test_scd2_unique_keys_option(aba_feed):
    res = scd.scd2(aba_feed, "customer_id", scd.CUSTOMER_ATTRS, key_name="k", unique_keys=True)
    rows = res.versions.collect()
    assert len(rows) == 4 and len({r.k for r in rows}) == 4


def test_snapshot_metrics_keep_latest_delivery(spark):
    ts1, ts2 = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 2)
    batches = spark.createDataFrame([(D(2024, 1, 1), "a", 10, 1, 5, 9, ts1), (D(2024, 1, 1), "a", 12, 2, 6, 9, ts2),
                                     (None, "a", 3, 0, 1, 1, ts1)], METRIC_SCHEMA)
    plain = rows_by(silver.stg_daily_metrics(batches), "date_key")
    snap = rows_by(silver.stg_daily_metrics(batches, snapshots=True), "date_key")
    assert plain[(D(2024, 1, 1),)].total_records == 22 and (None,) in plain
    assert snap[(D(2024, 1, 1),)].total_records == 12 and (None,) not in snap


def test_unknown_tenant_may_be_allowed(spark):
    from lakeline.operators import security
    df = spark.createDataFrame([(1, "api"), (2, None)], "x int, source_type string")
    store = security.default_policies()
    assert store.apply("ops_api", df).count() == 1
    assert store.apply("nobody", df, on_missing="allow").count() == 2
    with pytest.raises(security.UnknownTenantError):
        store.apply("nobody", df)


def test_scd2_links_versions_of_a_large_key_across_partitions(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(3000)]
    rows = [(1, f"n{i % 7}", None, "A", day) for i, day in enumerate(days)] + [(2, "n", "e", "A", D(2024, 1, 1))]
    feed = spark.createDataFrame(rows, CUSTOMER_SCHEMA).repartition(8)
    found = scd.scd2(feed, "customer_id", scd.CUSTOMER_ATTRS, key_name="k").versions.collect()
    expiry = {r.effective_date: (r.expiry_date, r.is_current) for r in found if r.customer_id == 1}
    assert expiry == {a: (b, False) for a, b in zip(days, days[1:])} | {days[-1]: (D(9999, 12, 31), True)}
    assert [r.is_current for r in found if r.customer_id == 2] == [True]
