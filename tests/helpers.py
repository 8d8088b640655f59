"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = ["source_registry", "raw_records", "metric_batches", "stg_customers", "stg_products",
          "kafka_messages", "object_files", "rest_pages", "dead_letters", "watermarks",
          "model_runs", "scored_records", "events", "orders", "customer", "lineitem", "part"]

SQL_DIR = Path(__file__).resolve().parent.parent / "lakeline" / "plans"


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.6g}") + 0.0
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.6g}") + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def canon(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(v.asDict() if hasattr(v, "asDict") else v for v in r))
    return out


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, con, sql: str) -> None:
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = canon(spark_rows(df))
    exp = canon(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    diff = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not diff, diff[:5]


def py_failed_keys(text, schema_name):
    """Plain-Python reading of the payload schemas, for brute-force checks."""
    import json as _json
    try:
        doc = _json.loads(text) if text is not None else None
    except ValueError:
        return ["$"]
    if not isinstance(doc, dict):
        return ["$"]
    def is_num(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    def is_int(v):
        return is_num(v) and float(v).is_integer()
    required = {"event_v1": {"id": is_int, "source_name": lambda v: isinstance(v, str),
                             "updated_at": lambda v: isinstance(v, str)},
                "order_v1": {"id": is_int, "amount": None, "status": None},
                "metric_v2": {"id": is_int, "created_at": lambda v: isinstance(v, str)}}
    if schema_name not in required:
        return []
    bad = set()
    for key, check in required[schema_name].items():
        if key not in doc or (check is not None and not check(doc[key])):
            bad.add(key)
    if "amount" in doc and not (is_num(doc["amount"]) and doc["amount"] >= 0):
        bad.add("amount")
    if "status" in doc and doc["status"] not in ("new", "active", "closed"):
        bad.add("status")
    if "status" in doc and not isinstance(doc["status"], str):
        bad.add("status")
    return sorted(bad)
