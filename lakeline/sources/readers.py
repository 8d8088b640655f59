"""Opening a registered source by type.

``open_source`` returns the records of one source as a DataFrame in the
bronze envelope (data, source_id, ingested_at, metadata) for batch sources,
or the raw message stream for topics. An unknown type raises ValueError, and so
does a REST source whose fetch run failed. ``lakeline.plans.source_runs`` reads all
registered sources in one run instead, in which each fails alone.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.sources import files, jdbc, kafka, rest, rest_scan
from lakeline.tables import SCHEMAS


def bucket_root(config: dict, store: str) -> str:
    bucket = config["bucket"]
    return (bucket if "://" in bucket else store.format(bucket=bucket)).rstrip("/")


def read_objects(spark: SparkSession, config: dict, modified_after: dt.datetime | None = None,
                 store: str = "s3a://{bucket}") -> DataFrame:
    """Objects under the source's bucket and prefix ending in '.format', as (path, content, modified_at, size).

    ``store`` says where a bucket lies; a bucket given as an address is taken as it is. The prefix may end
    within a name. Where no object has it, there are no rows.

    A listing filter selects the suffix; each object is read whole, since
    it holds one JSON document or one CSV file. File sources skip names
    starting with '_' or '.'.
    """
    fmt = config.get("format", "json")
    root = bucket_root(config, store)
    reader = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", f"*.{fmt}")
              .option("wholetext", True))
    if modified_after is not None:
        reader = reader.option("modifiedAfter", modified_after.strftime("%Y-%m-%dT%H:%M:%S"))
    try:
        df = reader.text(f"{root}/{config.get('prefix', '')}*")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS["object_files"])
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
                     F.col("_metadata.file_size").alias("size"))


def object_records(objects: DataFrame, source_id: str, ingested_at: dt.datetime) -> DataFrame:
    """Records of whole JSON documents and CSV files, tagged with their object key."""
    js = files.json_scan(objects).select("path", F.col("record").alias("data"))
    cs = files.csv_scan(objects).select(
        "path", F.when(~F.col("malformed"), F.to_json(F.struct(*files.CSV_FIELDS))).alias("data"))
    return js.unionByName(cs).select(
        "data", F.lit(source_id).alias("source_id"), F.lit(ingested_at).cast("timestamp_ntz").alias("ingested_at"),
        F.create_map(F.lit("key"), files.object_key(F.col("path"))).alias("metadata"))


def open_source(spark: SparkSession, source_id: str, source_type: str, config: dict | str,
                cursor: dt.datetime | None = None, fetch: rest_scan.Fetch = rest_scan.fetch_http) -> DataFrame:
    """Records of one registered source read with the reader its type selects."""
    cfg = json.loads(config) if isinstance(config, str) else dict(config)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if source_type == "rest_api":
        spec = spark.createDataFrame([(source_id, json.dumps(cfg), cursor)], "source_id string, config string, since timestamp_ntz")
        records, failed = rest.unwrap_pages(rest_scan.fetch_pages(spec, now, fetch), spec)
        if bad := failed.first():
            raise ValueError(f"{source_id}: page {bad.failed_page} answered with status {bad.status}")
        return records.select(F.col("record").alias("data"), "source_id",
                              F.col("fetched_at").alias("ingested_at"),
                              F.create_map().cast("map<string,string>").alias("metadata"))
    if source_type == "sql_database":
        rows = jdbc.read_incremental(spark, cfg, cursor)
        return rows.select(F.to_json(F.struct("*")).alias("data"), F.lit(source_id).alias("source_id"),
                           F.lit(now).cast("timestamp_ntz").alias("ingested_at"),
                           F.create_map().cast("map<string,string>").alias("metadata"))
    if source_type == "s3":
        return object_records(read_objects(spark, cfg, cursor), source_id, now)
    if source_type == "kafka":
        return kafka.kafka_stream(spark, cfg)
    raise ValueError(f"unsupported source type {source_type!r}")
