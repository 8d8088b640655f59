"""Property tests on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeline.functions.dates import Calendar
from lakeline.operators import gold, ingest, scd, silver

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

feed_rows = st.lists(st.tuples(
    st.integers(1, 3), st.sampled_from(["a", "b", None]), st.sampled_from(["x", "X", None]),
    st.sampled_from(["A", "B"]), st.one_of(st.none(), st.dates(dt.date(2024, 1, 1), dt.date(2024, 1, 10)))),
    min_size=1, max_size=25)


@SETTINGS
@given(feed_rows)
def test_scd2_invariants(spark, rows):
    feed = spark.createDataFrame(rows, "customer_id bigint, name string, email string, address string, "
                                       "effective_date date")
    res = scd.customer_history_collapsed(feed)
    out = res.versions.collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.customer_id, []).append(r)
    for versions in by_key.values():
        assert sum(v.is_current for v in versions) == 1
        versions.sort(key=lambda v: (v.effective_date, v.expiry_date))
        for a, b in zip(versions, versions[1:]):
            assert a.expiry_date == b.effective_date  # ranges meet, never overlap
    assert res.rejected.count() == sum(1 for r in rows if r[4] is None)


metric_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.dates(dt.date(2023, 12, 30), dt.date(2024, 1, 6))), st.sampled_from(["a", "b", "z"]),
    st.integers(-5, 100), st.integers(0, 10)), min_size=0, max_size=30)


@SETTINGS
@given(metric_rows)
def test_fact_has_days_times_sources_rows_regardless_of_partitioning(spark, rows):
    cal = Calendar(dt.date(2024, 1, 1), 5)
    batches = spark.createDataFrame(
        [(d, s, r, e, 1, 2, dt.datetime(2024, 1, 1)) for d, s, r, e in rows],
        "date_key date, source_id string, record_count bigint, error_count bigint, latency_p50_ms int, "
        "latency_p99_ms int, ingested_at timestamp_ntz")
    sources = spark.createDataFrame([("ka", "a"), ("kb", "b")], "source_key string, source_id string")
    one = gold.fct_daily_aggregates(sources, silver.stg_daily_metrics(batches), cal)
    many = gold.fct_daily_aggregates(sources.repartition(5), silver.stg_daily_metrics(batches.repartition(7)), cal)
    a, b = sorted(map(tuple, one.collect())), sorted(map(tuple, many.collect()))
    assert a == b and len(a) == 10
    expected = sum(r for d, s, r, e in rows if d is not None and s != "z" and cal.contains_date(d))
    assert sum(x[3] for x in a) == expected


@SETTINGS
@given(st.lists(st.sampled_from(['{"id": 1}', '{"id": "x"}', "{", "[]", '{"amount": -1, "id": 2}', None]),
                min_size=1, max_size=20))
def test_split_is_a_partition_of_the_input(spark, payloads):
    df = spark.createDataFrame([(p, "s") for p in payloads], "data string, source_id string")
    sources = spark.createDataFrame([("s", "order_v1")], "source_id string, schema_name string")
    checked = ingest.validate(df.withColumn("ingested_at", F.current_timestamp()), sources)
    accepted, rejected = ingest.split_valid(checked)
    assert accepted.count() + rejected.count() == len(payloads)
    assert rejected.where(F.col("error").isNull() | (F.col("error") == "")).count() == 0


def test_exact_percentiles_split_a_hot_group(spark):
    import numpy as np

    from lakeline.operators.quantiles import exact_percentiles
    rng = np.random.default_rng(7)
    hot = rng.exponential(100.0, 20000)
    rows = [("hot", float(x)) for x in hot] + [("one", 5.0), ("two", 1.0), ("two", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(8)
    out = {r.g: r for r in exact_percentiles(df, ["g"], "x", {"p50": 0.5, "p99": 0.99}).collect()}
    assert out["hot"].p50 == np.percentile(hot, 50)
    assert out["hot"].p99 == np.percentile(hot, 99)
    assert (out["one"].p50, out["one"].p99) == (5.0, 5.0)
    assert out["two"].p50 == 2.5 and abs(out["two"].p99 - 3.97) < 1e-9


def test_fingerprint_of_a_large_group_spans_batches(spark):
    import datetime as dt
    import hashlib

    from lakeline.operators import silver
    n = 25000  # more rows than one Arrow batch, so the hash runs across batches
    rows = [(dt.date(2024, 1, 1), "hot", i % 97, i % 5, None, i % 11, dt.datetime(2024, 1, 1, 0, 0, i % 60))
            for i in range(n)] + [(dt.date(2024, 1, 1), "cold", 1, 0, 3, 4, None)]
    df = spark.createDataFrame(rows, "date_key date, source_id string, record_count bigint, error_count bigint, "
                                     "latency_p50_ms int, latency_p99_ms int, ingested_at timestamp_ntz")
    got = {r.source_id: (r.deliveries, r.fingerprint)
           for r in silver.daily_batch_fingerprint(df).collect()}
    lines = sorted(f"{r}|{e}||{p99}|2024-01-01 00:00:{s:02d}.000000"
                   for _, _, r, e, _, p99, t in rows[:-1] for s in [t.second])
    assert got["hot"] == (n, hashlib.md5("\n".join(lines).encode()).hexdigest())
    assert got["cold"] == (1, hashlib.md5(b"1|0|3|4|").hexdigest())
