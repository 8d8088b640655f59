"""Queries without reference SQL, checked against plain-Python brute force on the tables."""

import csv
import io
import json

import pyarrow.parquet as pq
import pytest

from lakeline.plans import ingestion


def object_rows(folder):
    return pq.read_table(f"{folder}/object_files.parquet", columns=["path", "content"]).to_pylist()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_json_scan_matches_python(spark, request, folder):
    sf = request.getfixturevalue(folder)
    expected = set()
    for o in object_rows(sf):
        if not o["path"].endswith(".json"):
            continue
        try:
            doc = json.loads(o["content"])
        except ValueError:
            expected.add((o["path"], 0, None, True))
            continue
        items = doc if isinstance(doc, list) else [doc]
        for i, item in enumerate(items):
            expected.add((o["path"], i, json.dumps(item, separators=(",", ":"), ensure_ascii=False), False))
    got = {(r.path, r.position, r.record, r.malformed) for r in ingestion.json_scan(spark, sf).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_csv_scan_matches_python(spark, request, folder):
    sf = request.getfixturevalue(folder)
    expected = set()
    for o in object_rows(sf):
        if not o["path"].endswith(".csv"):
            continue
        lines = o["content"].split("\n")
        width = len(next(csv.reader([lines[0]])))
        for no, line in enumerate(lines):
            if no == 0 or line == "":
                continue
            fields = next(csv.reader(io.StringIO(line)))
            if len(fields) != width:
                expected.add((o["path"], no, None, None, None, None, None, True, line))
            else:
                expected.add((o["path"], no, *fields, False, None))
    got = {tuple(r) for r in ingestion.csv_scan(spark, sf).collect()}
    assert got == expected


def current_configs(folder):
    regs = pq.read_table(f"{folder}/source_registry.parquet").to_pylist()
    best = {}
    for r in regs:
        cur = best.get(r["source_id"])
        if cur is None or (r["registered_at"], r["config"]) > (cur["registered_at"], cur["config"]):
            best[r["source_id"]] = r
    return best


@pytest.mark.parametrize("folder", ["sf01", "odd", "sf001"])
def test_rest_unwrap_matches_python(spark, request, folder):
    sf = request.getfixturevalue(folder)
    regs = current_configs(sf)
    pages = pq.read_table(f"{sf}/rest_pages.parquet").to_pylist()
    runs = {}
    for p in pages:
        runs.setdefault((p["source_id"], p["fetched_at"].date()), []).append(p)
    expected = set()
    for (sid, _), rows in runs.items():
        cfg = json.loads(regs[sid]["config"]) if sid in regs else {}
        key, cap = cfg.get("data_key", "data"), int(cfg.get("max_pages", 10))
        out, failed = [], False
        for p in sorted(rows, key=lambda r: r["page"]):
            if p["page"] > cap:
                continue
            try:
                body = json.loads(p["body"])
            except (TypeError, ValueError):
                body = None
            items = body if isinstance(body, list) else (body.get(key) if isinstance(body, dict) else None)
            items = items if isinstance(items, list) else []
            if p["status"] != 200:
                failed = True
            if not items:
                break
            out += [(sid, p["fetched_at"], p["page"], i, json.dumps(x, separators=(",", ":"), ensure_ascii=False))
                    for i, x in enumerate(items)]
        if not failed:
            expected |= set(out)
    got = {(r.source_id, r.fetched_at, r.page, r.position, r.record)
           for r in ingestion.rest_unwrap(spark, sf).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_kafka_decode_matches_python(spark, request, folder):
    sf = request.getfixturevalue(folder)
    expected = set()
    for m in pq.read_table(f"{sf}/kafka_messages.parquet").to_pylist():
        try:
            text = None if m["value"] is None else m["value"].decode("utf-8")
        except UnicodeDecodeError:
            text = None
        try:
            is_json = text is not None and (json.loads(text) is not None or True)
        except ValueError:
            is_json = False
        expected.add((m["topic"], m["partition"], m["offset"], text, is_json))
    got = {(r.topic, r.partition, r.offset, r.text, r.is_json) for r in ingestion.kafka_decode(spark, sf).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_batch_metrics_approx_ranks_are_close(spark, request, folder):
    sf = request.getfixturevalue(folder)
    import numpy as np
    from pyspark.sql import functions as F

    from lakeline.functions import payload
    raw = spark.read.parquet(f"{sf}/raw_records.parquet")
    v = payload.parse(F.col("data"))
    lat = raw.select(F.to_date("ingested_at").alias("d"), "source_id",
                     ((F.unix_micros(F.col("ingested_at").cast("timestamp"))
                       - F.unix_micros(payload.field_timestamp(v, "updated_at").cast("timestamp"))) / 1000.0)
                     .alias("x")).where("x is not null").toPandas()
    groups = {k: np.sort(g["x"].to_numpy()) for k, g in lat.groupby(["d", "source_id"])}
    approx = ingestion.batch_metrics_approx(spark, sf).collect()
    for r in approx:
        xs = groups.get((r.date_key, r.source_id))
        if xs is None:
            assert r.latency_p50_ms is None
            continue
        n = len(xs)
        for p, got in ((0.5, r.latency_p50_ms), (0.99, r.latency_p99_ms)):
            # The value reported sits within 1% of n ranks of the exact quantile.
            lo = np.searchsorted(np.floor(xs), got, "left")
            hi = np.searchsorted(np.floor(xs), got, "right")
            target = p * (n - 1)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf01", "odd", "sf1"])
def test_land_files_counts_match_python(spark, request, folder):
    from tests.helpers import py_failed_keys
    sf = request.getfixturevalue(folder)
    regs = current_configs(sf)
    expected = {}
    for o in object_rows(sf):
        for sid, r in regs.items():
            if r["source_type"] != "s3":
                continue
            cfg = json.loads(r["config"])
            head = f"s3://{cfg['bucket']}/{cfg.get('prefix', '')}"
            fmt = cfg.get("format", "json")
            if not (o["path"].startswith(head) and o["path"].endswith("." + fmt)):
                continue
            acc = rej = 0
            if fmt == "json":
                try:
                    doc = json.loads(o["content"])
                    items = doc if isinstance(doc, list) else [doc]
                    for item in items:
                        text = json.dumps(item)
                        if py_failed_keys(text, r["schema_name"]):
                            rej += 1
                        else:
                            acc += 1
                except ValueError:
                    rej = 1
            elif fmt == "csv":
                lines = o["content"].split("\n")
                header = next(csv.reader([lines[0]]))
                for line in lines[1:]:
                    if line == "":
                        continue
                    fields = next(csv.reader(io.StringIO(line)))
                    if len(fields) != len(header):
                        rej += 1
                    elif py_failed_keys(json.dumps(dict(zip(header, fields))), r["schema_name"]):
                        rej += 1
                    else:
                        acc += 1
            expected[(sid, o["path"])] = (acc, rej)
    got = {(r.source_id, r.path): (r.accepted, r.rejected) for r in ingestion.land_files(spark, sf).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_validate_records_matches_python(spark, request, folder):
    from tests.helpers import py_failed_keys
    sf = request.getfixturevalue(folder)
    regs = current_configs(sf)
    expected = sorted((r["data"], r["source_id"], py_failed_keys(r["data"], regs.get(r["source_id"], {}).get("schema_name")))
                      for r in pq.read_table(f"{sf}/raw_records.parquet", columns=["data", "source_id"]).to_pylist())
    got = sorted((r.data, r.source_id, list(r.failed_keys)) for r in ingestion.validate_records(spark, sf).collect())
    assert got == expected


def test_custom_source_reads_every_line(spark, sf01):
    expected = sum(1 for o in object_rows(sf01) if o["path"].endswith(".jsonl")
                   for line in o["content"].split("\n") if line.strip())
    out = ingestion.custom_source(spark, sf01)
    assert out.count() == expected
    valid = sum(1 for o in object_rows(sf01) if o["path"].endswith(".jsonl")
                for line in o["content"].split("\n") if line.strip() and _is_object(line))
    assert out.where("is_valid").count() == valid


def _is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False
