"""Models, feature store, row policies, reports and streaming restarts."""

import csv
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeline.operators import features as feat
from lakeline.operators import security
from lakeline.plans import analytics, ml, streams
from lakeline.plans import warehouse as W
from lakeline.streaming import ingest as stream_ingest


@pytest.fixture(scope="module")
def split(spark, sf01):
    return ml.split_rows(spark, ml.feature_rows(spark, sf01), tempfile.mkdtemp(prefix="split-")).cache()


def test_best_run_ranks_unscored_last(spark):
    runs = spark.createDataFrame([
        ("r1", "e", "lr", float("nan"), "p1"), ("r2", "e", "rf", -0.5, "p2"), ("r3", "e", "gb", None, "p3"),
        ("r0", "other", "lr", 0.9, "p0")], "run_id string, experiment string, model_type string, test_r2 double, "
                                          "artifact_path string")
    assert ml.best_of(runs, "e").first().run_id == "r2"


def test_feature_store_save_list_load(spark, sf001):
    store = feat.FeatureStore(spark, tempfile.mkdtemp(prefix="fs-"))
    fact = W.load_gold(spark, sf001).fct_daily_aggregates
    store.save("time_features", feat.time_features(fact))
    store.save("time_features", feat.time_features(fact))
    assert store.list() == ["time_features"]
    assert store.load("time_features").count() == fact.count()
    with pytest.raises(KeyError):
        store.load("missing")


def test_row_policies(spark, sf001):
    g = W.load_gold(spark, sf001)
    everyone = security.secured_fact(g.fct_daily_aggregates, g.dim_sources, "all_hands")
    assert everyone.count() == g.fct_daily_aggregates.count()
    with pytest.raises(security.UnknownTenantError):
        analytics.row_security(spark, sf001, tenant="nobody")
    store = security.default_policies()
    store.add_policy("ops_api", "source_type = 'stream'")
    api = analytics.row_security(spark, sf001, tenant="ops_api", policies=store)
    streams_only = analytics.row_security(spark, sf001, tenant="ops_stream")
    assert api.count() == streams_only.count()


def test_report_snapshot_is_csv_with_header(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-")
    rows = analytics.export_report(spark, sf001, tenant="ops_api", out_dir=out)
    written = [d for d in os.listdir(out) if d.startswith("weekly_source_volume_") and d.endswith(".csv")]
    assert len(written) == 1
    parts = [p for p in os.listdir(os.path.join(out, written[0])) if p.endswith(".csv")]
    with open(os.path.join(out, written[0], parts[0])) as fh:
        assert next(csv.reader(fh)) == ["iso_year", "iso_week", "source_id", "records", "errors"]
    assert rows.count() > 0


def test_stream_ingest_restart_equals_batch(spark, sf01):
    msgs = spark.read.parquet(f"{sf01}/kafka_messages.parquet")
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    parts = msgs.withColumn("_b", F.pmod(F.col("offset"), F.lit(3))).cache()
    bronze, dead, ckpt = (os.path.join(root, x) for x in ("bronze", "dead", "ckpt"))

    def run():
        q = stream_ingest.start_topic_ingest(
            stream_ingest.message_file_stream(spark, landing, max_files_per_trigger=1),
            bronze, dead, ckpt, available_now=True)
        q.awaitTermination()

    for b in range(3):  # each part arrives after a stop
        parts.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(landing)
        run()
    streamed = {(r.source_id, r.partition, r.offset) for r in stream_ingest.read_bronze(spark, bronze).collect()}
    batch_root = tempfile.mkdtemp(prefix="stream-batch-")
    batch = {(r.source_id, r.partition, r.offset) for r in streams.stream_ingest(spark, sf01, batch_root).collect()}
    assert streamed == batch
    assert spark.read.parquet(bronze).count() == len(streamed)


def test_replayed_micro_batch_is_not_landed_twice(spark, sf001):
    root = tempfile.mkdtemp(prefix="replay-epoch-")
    msgs = spark.read.parquet(f"{sf001}/kafka_messages.parquet").cache()
    bronze, dead = os.path.join(root, "bronze"), os.path.join(root, "dead")
    stream_ingest.land_batch(msgs, 7, bronze, dead)
    first = spark.read.parquet(bronze).count(), spark.read.parquet(dead).count()
    stream_ingest.land_batch(msgs, 7, bronze, dead)
    assert (spark.read.parquet(bronze).count(), spark.read.parquet(dead).count()) == first
    assert first[0] + first[1] == msgs.count()


def test_stream_score_equals_batch_score(spark, sf001):
    root = tempfile.mkdtemp(prefix="sscore-")
    streamed = streams.stream_score(spark, sf001, root)
    registry = ml.ModelRegistry(spark, f"{root}/registry")
    batch = ml.score_rows(spark, spark.read.parquet(f"{root}/incoming"), registry, root).scored
    a = {(r.date_key, r.source_id): (r.prediction, r.model_version) for r in streamed.collect()}
    b = {(r.date_key, r.source_id): (r.prediction, r.model_version) for r in batch.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k][0] - b[k][0]) < 1e-9 and a[k][1] == b[k][1] for k in a)


def test_batch_score_keeps_original_rows(spark, sf001):
    scored = ml.batch_score(spark, sf001)
    feats = ml.feature_rows(spark, sf001)
    assert scored.count() == feats.count()
    joined = scored.join(feats.select("date_key", "source_id", F.col("record_count").alias("rc")),
                         ["date_key", "source_id"])
    assert joined.where("rc != record_count").count() == 0
    assert scored.where("model_version is null").count() == 0


def test_quality_gate_holds_back_gold(spark, sf001):
    from lakeline.operators.quality import QualityGateError
    from lakeline.plans import layers
    root = tempfile.mkdtemp(prefix="gate-")
    silver, gold = W.build_warehouse(spark, sf001, root)
    failed = [r for r in silver.checks.collect() if not r.passed]
    if failed:
        assert gold is None and layers.current_build(spark, f"{root}/silver") is None
        with pytest.raises(QualityGateError):
            W.build_warehouse(spark, sf001, tempfile.mkdtemp(prefix="gate-"), strict=True)
    else:
        assert layers.current_build(spark, f"{root}/silver") == silver.build_id
