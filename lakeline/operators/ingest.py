"""Ingestion operators: validation of staged records, cursors and run counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.operators.validation import SchemaRegistry, default_registry
from lakeline.sources.registry import READERS
from lakeline.session import checkpoint_root

SUPPORTED_TYPES = list(READERS)


def validate(records: DataFrame, sources: DataFrame,
             registry: SchemaRegistry | None = None, parsed: str | None = None) -> DataFrame:
    """Add ``schema_name``, ``failed_keys`` and ``is_valid`` to staged records.

    The schema comes from the source's newest registration; records of
    unregistered sources, or naming no or an unknown schema, need only be
    JSON objects. The join to the (small) source list is left to the
    planner, which broadcasts it when its measured size allows; otherwise
    adaptive execution splits the hot source's partitions. ``parsed`` names a
    column of ``records`` that holds the parsed payload, if there is one.
    """
    named = records.join(sources.select("source_id", "schema_name"), "source_id", "left")
    return check(named, registry, parsed)


def check(named: DataFrame, registry: SchemaRegistry | None = None, parsed: str | None = None) -> DataFrame:
    """Add ``failed_keys`` and ``is_valid`` to records that already carry ``schema_name``."""
    reg = registry or default_registry()
    return (reg.with_failing_keys(named, "data", F.col("schema_name"), parsed=parsed)
            .withColumn("is_valid", F.size("failed_keys") == 0))


def envelope(payloads: DataFrame, source_id: str | Column, ingested_at: Column,
             metadata: Column | None = None, data: str = "data") -> DataFrame:
    """Wrap payload text in the bronze envelope (data, source_id, ingested_at, metadata).

    ``metadata`` defaults to an empty map.
    """
    sid = F.lit(source_id) if isinstance(source_id, str) else source_id
    meta = metadata if metadata is not None else F.create_map().cast("map<string,string>")
    return payloads.select(F.col(data).alias("data"), sid.alias("source_id"),
                           ingested_at.cast("timestamp_ntz").alias("ingested_at"), meta.alias("metadata"))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of validated records; rejected rows carry their error text.

    The two filters are complementary on ``is_valid``, so every record lands
    in exactly one half. Stage ``checked`` (write or checkpoint it) before
    splitting, so both halves read the same validated rows.
    """
    accepted = checked.where(F.col("is_valid"))
    rejected = checked.where(~F.col("is_valid")).withColumn("error", error_text(F.col("failed_keys")))
    return accepted, rejected


def error_text(failed_keys: Column) -> Column:
    """Dead-letter message of a rejected record, one message per key, '; '-joined."""
    msgs = F.transform(failed_keys, lambda k: F.when(k == "$", F.lit("payload is not a JSON object"))
                       .otherwise(F.concat(F.lit("property '"), k, F.lit("' is missing or invalid"))))
    return F.array_join(msgs, "; ")


def new_since_cursor(records: DataFrame, watermarks: DataFrame, column: str = "ingested_at") -> DataFrame:
    """Records after their source's cursor (strictly); all when it has none."""
    wm = watermarks.select("source_id", F.col("last_processed").alias("_cursor"))
    return (records.join(wm, "source_id", "left")
            .where(F.col("_cursor").isNull() | (F.col(column) > F.col("_cursor")))
            .drop("_cursor"))


def advance_watermarks(read: DataFrame, old: DataFrame, column: str = "ingested_at",
                       default_key: str = "ingested_at") -> DataFrame:
    """Next cursor per source: the larger of the old one and the newest row read.

    Sources with nothing new keep their cursor; new sources get
    ``default_key`` as their watermark key.
    """
    stats = read.groupBy("source_id").agg(F.max(column).alias("_newest"),
                                          F.count(F.lit(1)).alias("rows_read"))
    both = old.select("source_id", "last_processed", "watermark_key").join(stats, "source_id", "full_outer")
    return both.select(
        "source_id",
        F.greatest("last_processed", "_newest").alias("last_processed"),
        F.coalesce("watermark_key", F.lit(default_key)).alias("watermark_key"),
        F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"))


def late_rows(records: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Rows stamped at or before their source's cursor, which a strict load never reads."""
    wm = watermarks.select("source_id", "last_processed")
    behind = records.join(wm, "source_id", "inner").where(F.col("ingested_at") <= F.col("last_processed"))
    return (behind.groupBy("source_id")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.min("ingested_at").alias("oldest"),
                 F.max("ingested_at").alias("newest"), F.first("last_processed").alias("_cursor"))
            .select("source_id", F.col("late_rows").cast("long"), "oldest", "newest",
                    F.expr("timestampdiff(HOUR, newest, _cursor)").cast("long").alias("lag_hours")))


def run_summary(per_source: DataFrame) -> DataFrame:
    """One row: accepted and rejected totals and sources that landed anything."""
    return per_source.agg(
        F.coalesce(F.sum("records_read"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum("errors"), F.lit(0)).cast("long").alias("error_records"),
        F.count_if(F.col("records_read") > 0).cast("long").alias("sources_processed"))


def batch_metrics(records: DataFrame, dead_letters: DataFrame, exact: bool = True) -> DataFrame:
    """Per (day, source): staged rows, dead letters and p50/p99 latency in ms.

    Latency is ``ingested_at`` minus the payload's ``updated_at``. Exact
    percentiles select order statistics over range-partitioned latencies,
    so a very large day is split over many tasks (see
    ``lakeline.operators.quantiles``); ``exact=False`` uses a bounded
    mergeable sketch whose rank error is under 0.01% of the group size.
    """
    from lakeline.functions import payload
    from lakeline.operators.quantiles import exact_percentiles
    v = payload.parse(F.col("data"))
    updated = payload.field_timestamp(v, "updated_at")
    # Local timestamps are subtracted as such, so that no time zone takes part.
    micros = F.timestamp_diff("MICROSECOND", updated.cast("timestamp_ntz"), F.col("ingested_at"))
    # Payloads are parsed once; the narrow latency rows are staged for the passes below.
    checkpoint_root(records.sparkSession)
    rows = records.select(F.to_date("ingested_at").alias("date_key"), "source_id",
                          micros.alias("latency"))
    keys = ["date_key", "source_id"]
    if not exact:
        tail = [F.floor(F.percentile_approx("latency", p, 10000) / 1000).cast("long").alias(f"latency_{n}_ms")
                for n, p in (("p50", 0.5), ("p99", 0.99))]
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("record_count"), *tail)
    rows = rows.checkpoint(eager=True)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("record_count"))
    if dead_letters is not None:
        entries = dead_letters.dropDuplicates(["filename"]).groupBy(
            F.to_date("failed_at").alias("date_key"), "source_id").agg(
            F.count(F.lit(1)).cast("long").alias("error_count"))
        counts = (counts.join(entries, keys, "full_outer")
                  .select(*keys, F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"),
                          F.coalesce("error_count", F.lit(0)).cast("long").alias("error_count")))
    lat = exact_percentiles(rows, keys, "latency", {"_p50": 0.5, "_p99": 0.99})
    out = counts.join(lat, keys, "left")
    return out.select(*counts.columns, F.floor(F.col("_p50") / 1000).cast("long").alias("latency_p50_ms"),
                      F.floor(F.col("_p99") / 1000).cast("long").alias("latency_p99_ms"))
