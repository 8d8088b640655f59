"""Writing and publishing layer tables.

A layer build writes its tables under a build folder, runs its checks on
what was written, and only then points the layer's ``_current`` marker at
the build. Readers resolve tables through the marker, so a failed build is
never seen.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.tables import read_if_exists


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Fully rewrite a table and return a reader of what was written."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_build_id() -> str:
    """A sortable, unique id for one layer build: UTC time plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S_") + uuid.uuid4().hex[:8]


def publish(spark: SparkSession, layer_root: str, build_id: str) -> None:
    """Point the layer at ``build_id``. Markers are only added, so a reader always finds one."""
    (spark.range(1).select(F.lit(build_id).alias("build_id"),
                           F.current_timestamp().alias("published_at"))
     .write.mode("append").parquet(f"{layer_root}/_current"))


def current_build(spark: SparkSession, layer_root: str) -> str | None:
    """The build the layer currently points at, or None before the first publish."""
    markers = read_if_exists(spark, f"{layer_root}/_current")
    if markers is None:
        return None
    row = markers.orderBy(F.col("published_at").desc(), F.col("build_id").desc()).first()
    return row["build_id"] if row else None


def read_published(spark: SparkSession, layer_root: str, table: str) -> DataFrame:
    """Read ``table`` from the layer's published build."""
    build = current_build(spark, layer_root)
    if build is None:
        raise FileNotFoundError(f"nothing published under {layer_root}")
    return spark.read.parquet(f"{layer_root}/{build}/{table}")
