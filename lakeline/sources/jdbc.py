"""Database sources read incrementally through JDBC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_incremental(spark: SparkSession, config: dict, cursor: dt.datetime | None,
                     num_partitions: int = 8) -> DataFrame:
    """Rows of the source's query updated strictly after ``cursor`` (all without one).

    The query runs as a subquery; the cursor predicate is applied with
    ``where`` and pushed into the database by Spark's JDBC source.
    """
    query = config["query"]
    field = config.get("watermark_field", "updated_at")
    if "{" + field + "}" in query:
        # A query written with a cursor placeholder: compare against the
        # epoch on a first run so every row qualifies.
        fill = (cursor or dt.datetime(1970, 1, 1)).isoformat(sep=" ")
        query = query.replace("{" + field + "}", fill)
    df = (spark.read.format("jdbc")
          .option("url", config["connection_string"])
          .option("dbtable", f"({query}) src")
          .option("numPartitions", num_partitions)
          .load())
    if cursor is not None:
        df = df.where(F.col(field) > F.lit(cursor))
    return df


def incremental_rows(table: DataFrame, cursors: DataFrame, cursor_column: str) -> DataFrame:
    """Rows of a per-source table whose ``cursor_column`` is after the source's cursor."""
    return (table.join(cursors.select("source_id", "last_processed"), "source_id", "left")
            .where(F.col("last_processed").isNull()
                   | (F.col(cursor_column) > F.col("last_processed"))))
