"""Silver layer: latest source records, payload deduplication and daily metrics.

Newest-row-per-key uses ``row_number() == 1`` over a window. Spark plans it
with a partial ``WindowGroupLimit`` before the shuffle, so each map task
forwards a single candidate per key and a hot source does not send all of
its rows to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.functions import hashing, payload


def newest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def stg_sources(raw: DataFrame, keys: tuple[str, ...] = ("source_id",)) -> DataFrame:
    """Newest bronze record per key with its payload hash.

    Ties on ``ingested_at`` go to the smallest ``record_hash``; the metadata
    text settles rows that are equal in both.

    Two phases keep the wide payload out of the heavy work: a hash
    aggregation over the narrow (key, ingested_at) columns finds each key's
    newest time, a semi-join on (key, time) keeps only rows stamped with it
    (the join partitions by key and time, so a hot source spreads over many
    tasks), and only those candidates are hashed and ranked.
    """
    newest_at = raw.groupBy(*keys).agg(F.max("ingested_at").alias("_newest"))
    cond = [raw[k].eqNullSafe(newest_at[k]) for k in keys] + \
        [raw["ingested_at"].eqNullSafe(newest_at["_newest"])]
    candidates = raw.join(newest_at, cond, "left_semi")
    hashed = candidates.withColumn("record_hash", hashing.record_hash("data"))
    newest = newest_per_key(hashed, list(keys), [
        F.col("ingested_at").desc_nulls_last(),
        F.col("record_hash").asc_nulls_last(),
        F.to_json("metadata").asc_nulls_last(),
    ])
    return newest.select("source_id", "data", "ingested_at", "metadata", "record_hash")


def dedup_bronze(raw: DataFrame) -> DataFrame:
    """One row per (source_id, record_hash): the newest copy and how many copies.

    Payloads are compared by their stored text, so key order or white space
    make payloads different. Aggregation is partial on the map side, so
    repeated content of a hot source collapses before the shuffle.
    """
    hashed = raw.withColumn("record_hash", hashing.record_hash("data"))
    order = F.struct(F.col("ingested_at"), F.to_json("metadata"))
    return (hashed.groupBy("source_id", "record_hash")
            .agg(F.any_value("data").alias("data"),
                 F.max("ingested_at").alias("ingested_at"),
                 F.max_by("metadata", order).alias("metadata"),
                 F.count(F.lit(1)).alias("copies"))
            .select("source_id", "record_hash", "data", "ingested_at", "metadata", "copies"))


def duplicate_rate(raw: DataFrame) -> DataFrame:
    """Per source: rows, distinct payloads and the share of rows that repeat a payload.

    Counts come from one partially aggregated pass per (source, payload
    hash), then one per source.
    """
    per_hash = (raw.groupBy("source_id", hashing.record_hash("data").alias("record_hash"))
                .agg(F.count(F.lit(1)).alias("copies")))
    rows = F.sum("copies")
    return per_hash.groupBy("source_id").agg(
        rows.cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_payloads"),
        ((rows - F.count(F.lit(1))) / rows * 100.0).alias("duplicate_pct"))


def stg_daily_metrics(batches: DataFrame, snapshots: bool = False) -> DataFrame:
    """Per (date_key, source_id): summed counts, mean latencies, day count.

    Every delivered batch counts, including redeliveries and negative
    counts; a NULL ``date_key`` forms its own group per source. With
    ``snapshots`` each delivery is taken as the full state of its day, so
    only the latest delivery per day and source counts (rows without a day
    are then dropped).
    """
    if snapshots:
        batches = latest_metric_batch(batches)
    return (batches.groupBy("date_key", "source_id")
            .agg(F.sum("record_count").cast("long").alias("total_records"),
                 F.sum("error_count").cast("long").alias("total_errors"),
                 F.avg("latency_p50_ms").alias("avg_latency_p50"),
                 F.avg("latency_p99_ms").alias("avg_latency_p99"))
            .withColumn("day_count", F.col("date_key").isNotNull().cast("long")))


def latest_metric_batch(batches: DataFrame) -> DataFrame:
    """Per (date_key, source_id) the most recently ingested delivery.

    For inputs that are snapshots rather than increments. Ties on
    ``ingested_at`` go to the larger record count, then error count.
    """
    dated = batches.where(F.col("date_key").isNotNull())
    newest = newest_per_key(dated, ["date_key", "source_id"], [
        F.col("ingested_at").desc_nulls_last(),
        F.col("record_count").desc_nulls_last(),
        F.col("error_count").desc_nulls_last(),
        F.col("latency_p50_ms").desc_nulls_last(),
        F.col("latency_p99_ms").desc_nulls_last(),
    ])
    return newest.select("date_key", "source_id", "record_count", "error_count",
                         "latency_p50_ms", "latency_p99_ms", "ingested_at")


def _field_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def _md5_of_sorted_lines(batches):
    """Running MD5 per group over rows sorted by (group, line): one digest per group.

    Rows arrive grouped and sorted within the partition; a group's lines are
    fed to the hash in order, joined by newlines, and only the running hash
    is kept, so memory does not grow with the group.
    """
    import hashlib

    import pandas as pd

    key, digest = None, None
    for pdf in batches:
        out = []
        if pdf.empty:
            continue
        k = list(zip(pdf["date_key"], pdf["source_id"]))
        starts = [0] + [i for i in range(1, len(k)) if k[i] != k[i - 1]] + [len(k)]
        for a, b in zip(starts, starts[1:]):
            chunk = "\n".join(pdf["line"].iloc[a:b]).encode("utf-8")
            if k[a] != key:
                if digest is not None:
                    out.append((key[0], key[1], digest.hexdigest()))
                key, digest = k[a], hashlib.md5()
                digest.update(chunk)
            else:
                digest.update(b"\n" + chunk)
        if out:
            yield pd.DataFrame(out, columns=["date_key", "source_id", "fingerprint"])
    if digest is not None:
        yield pd.DataFrame([(key[0], key[1], digest.hexdigest())],
                           columns=["date_key", "source_id", "fingerprint"])


def daily_batch_fingerprint(batches: DataFrame) -> DataFrame:
    """Per (date_key, source_id): delivery count and an order-free fingerprint.

    Each delivery is written as
    ``record_count|error_count|latency_p50_ms|latency_p99_ms|ingested_at``;
    the sorted lines joined by newlines are hashed with MD5. MD5 is
    sequential, so each group is hashed in one task, but as a stream over
    its sorted lines (the sort spills to disk) rather than a collected list.
    """
    line = F.concat_ws(
        "|", _field_text("record_count"), _field_text("error_count"),
        _field_text("latency_p50_ms"), _field_text("latency_p99_ms"),
        F.coalesce(F.date_format("ingested_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("")))
    lines = batches.where(F.col("date_key").isNotNull()).select("date_key", "source_id", line.alias("line"))
    counts = lines.groupBy("date_key", "source_id").agg(F.count(F.lit(1)).alias("deliveries"))
    ordered = (lines.repartition("date_key", "source_id")
               .sortWithinPartitions("date_key", "source_id", "line"))
    digests = ordered.mapInPandas(_md5_of_sorted_lines,
                                  "date_key date, source_id string, fingerprint string")
    return counts.join(digests, ["date_key", "source_id"]).select(
        "date_key", "source_id", F.col("deliveries").cast("long"), "fingerprint")


def dim_sources_clean(stg: DataFrame) -> DataFrame:
    """Cleaned source dimension from each source's newest payload.

    Name and type are the payload's values unchanged; ``created_at`` is the
    payload's ISO timestamp, NULL when it does not parse.
    """
    v = payload.parse("data")
    return (stg.where(F.col("record_hash").isNotNull())
            .select(F.col("source_id"), F.col("ingested_at"), v.alias("_v"))
            .select(hashing.surrogate_key("source_id").alias("source_key"),
                    F.col("source_id"),
                    payload.field_text(F.col("_v"), "source_name").alias("source_name"),
                    payload.field_text(F.col("_v"), "source_type").alias("source_type"),
                    payload.field_timestamp(F.col("_v"), "created_at").alias("created_at"),
                    F.col("ingested_at").alias("cleaned_at")))
