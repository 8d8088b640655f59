"""Declared schemas of the pipeline's input tables and a tolerant loader."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "source_registry": "source_id string, source_type string, config string, "
                       "schema_name string, registered_at timestamp_ntz",
    "raw_records": "data string, source_id string, ingested_at timestamp_ntz, "
                   "metadata map<string,string>",
    "metric_batches": "date_key date, source_id string, record_count bigint, error_count bigint, "
                      "latency_p50_ms int, latency_p99_ms int, ingested_at timestamp_ntz",
    "stg_customers": "customer_id bigint, name string, email string, address string, "
                     "effective_date date",
    "stg_products": "product_id bigint, name string, category string, price decimal(18,2), "
                    "effective_date date",
    "kafka_messages": "key binary, value binary, topic string, partition int, offset bigint, "
                      "timestamp timestamp_ntz",
    "object_files": "path string, content string, modified_at timestamp_ntz, size bigint",
    "rest_pages": "source_id string, request_url string, page int, status int, body string, "
                  "fetched_at timestamp_ntz",
    "dead_letters": "original_data string, source_id string, error string, "
                    "failed_at timestamp_ntz, filename string",
    "watermarks": "source_id string, last_processed timestamp_ntz, watermark_key string",
    "model_runs": "run_id string, experiment string, model_type string, n_features int, "
                  "n_train_samples bigint, n_test_samples bigint, params string, train_r2 double, "
                  "test_r2 double, started_at timestamp_ntz, artifact_path string",
    "scored_records": "record_id bigint, source_id string, date_key date, model_version int, "
                      "prediction double, actual double, scored_at timestamp_ntz",
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet data under ``path``, or None when nothing was written there yet.

    Any other failure is raised: a store that does not answer is not an empty one.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_table(spark: SparkSession, tables_dir: str, name: str,
               schema: str | None = None) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``tables_dir``.

    A table that does not exist yet reads as empty with its declared schema,
    so a first run over a fresh lake behaves like a run over empty inputs.
    """
    path = table_path(tables_dir, name)
    declared = schema or SCHEMAS.get(name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) or declared is None:
            raise
        return spark.createDataFrame([], declared)
    if declared is not None:
        wanted = [f.strip().split(" ")[0] for f in _split_fields(declared)]
        present = set(df.columns)
        df = df.select(*[c for c in wanted if c in present])
    return df


def _split_fields(ddl: str) -> list[str]:
    out, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out
