"""Ingestion jobs: sources to bronze, dead letters and cursors.

A run stages each source's new records once (validated, on disk), writes bronze and dead letters from
them, and then adds its counts and new cursors to the lake's ledger, which makes it count (see
``lakeline.plans.lake``). A run that stops before has landed nothing, and is simply run again.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions import payload
from lakeline.operators import deadletter as dlq
from lakeline.operators import ingest as ops
from lakeline.operators import json_schema
from lakeline.operators.validation import SchemaRegistry
from lakeline.plans import layers
from lakeline.plans.lake import (BRONZE_COLUMNS, Lake, commit, load_watermarks, read_bronze, read_ledger, save_watermarks, stage,
                                 utc_now, was_done, write_batch)
from lakeline.session import new_run_dir
from lakeline.sources import files, rest
from lakeline.sources.kafka import decode_messages
from lakeline.sources.registry import current_sources, merge_registrations, resolve_readers
from lakeline.tables import load_table

log = logging.getLogger(__name__)

POSITION = "struct<topic:string,partition:int,offset:bigint>"


def new_lake(spark: SparkSession, tables_dir: str, job: str) -> Lake:
    """A fresh lake whose cursor state starts from the tables' watermarks."""
    lake = Lake(new_run_dir(spark, job))
    save_watermarks(spark, lake, load_table(spark, tables_dir, "watermarks"))
    return lake


# ---- source registry ----------------------------------------------------------------

def register_sources(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the registrations into the stored source list; return the current list."""
    root = store_root or new_run_dir(spark, "registry")
    log_path = f"{root}/registrations"
    build = layers.current_build(spark, log_path)
    stored = spark.read.parquet(f"{log_path}/{build}/log") if build else None
    merged = merge_registrations(stored, load_table(spark, tables_dir, "source_registry"))
    new_build = layers.new_build_id()
    merged.write.mode("overwrite").parquet(f"{log_path}/{new_build}/log")
    layers.publish(spark, log_path, new_build)
    current = current_sources(spark.read.parquet(f"{log_path}/{new_build}/log"))
    return layers.write_table(current, f"{root}/sources/{new_build}")


def read_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reader each registered source's type selects, or unsupported."""
    return resolve_readers(current_sources(load_table(spark, tables_dir, "source_registry")))


def current_source_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest registration of every source in the tables folder."""
    return current_sources(load_table(spark, tables_dir, "source_registry"))


# ---- validation -----------------------------------------------------------------------

def validate_records(spark: SparkSession, tables_dir: str,
                     registry: SchemaRegistry | None = None) -> DataFrame:
    """Every staged record with the failing properties of the schema its source names."""
    raw = load_table(spark, tables_dir, "raw_records")
    out = ops.validate(raw, current_source_list(spark, tables_dir), registry)
    return out.select("data", "source_id", "ingested_at", "schema_name", "is_valid", "failed_keys")


def closed_status(data: Column) -> Column:
    """Example record predicate: true unless the payload's status is exactly 'closed'."""
    v = payload.parse(data)
    status = F.when(payload.is_object(v) & (payload.kind(payload.field(v, "status")) == "STRING"),
                    F.try_variant_get(v, payload.path("status"), "string"))
    return F.coalesce(status != F.lit("closed"), F.lit(True))


def record_filter(spark: SparkSession, tables_dir: str, predicate: Column | None = None) -> DataFrame:
    """Drop records failing ``predicate`` before validation, without dead-lettering them.

    Payloads are parsed for validation in the same projection that tests the predicate, so a predicate
    that parses them with ``payload.parse`` shares the result.
    """
    pred = closed_status(F.col("data")) if predicate is None else predicate
    raw = load_table(spark, tables_dir, "raw_records").select(
        "*", F.coalesce(pred, F.lit(False)).alias("_pass"), payload.parse("data").alias("_payload"))
    checked = ops.validate(raw, current_source_list(spark, tables_dir), parsed="_payload")
    return checked.groupBy("source_id").agg(
        F.count_if(~F.col("_pass")).cast("long").alias("dropped"),
        F.count_if(F.col("_pass") & F.col("is_valid")).cast("long").alias("accepted"),
        F.count_if(F.col("_pass") & ~F.col("is_valid")).cast("long").alias("rejected"))


# ---- runs -----------------------------------------------------------------------------------

YEARLY_RUNS = [dt.datetime(year, 1, 1) for year in range(2025, 2031)]


def land_run(lake: Lake, job: str, run_id: str, run_at: dt.datetime, sources: DataFrame, records: DataFrame,
             registry: SchemaRegistry | None = None, failing: Column | None = None, newest: DataFrame | None = None,
             full: bool = False) -> DataFrame:
    """Check, land and commit the records of one run; returns its ledger rows. A run that is done is not repeated.

    ``sources`` has a row for each source of the run: ``source_id``, ``source_type``, ``schema_name``, ``since`` (its
    cursor) and ``reason`` (why it can't be read, else null). ``records`` are in the bronze envelope and may
    add ``fault`` (text, where reading a record failed), ``origin`` (text to put before its errors) and
    ``position`` (topic, partition and offset). ``failing`` gives the error of a source that failed after
    its rows were read: all of them become dead letters, and its cursor stays. ``newest`` gives each
    source's new cursor where that isn't the latest ``ingested_at``. A ``full`` load replaces the one before it.

    Sources may share records (see ``with_feeds``): then ``records`` and ``newest`` have the feed as ``source_id``, and
    a source takes those after its ``after``, or all where that is null. Sources of one feed can't fail apart.
    """
    spark = sources.sparkSession
    if was_done(spark, lake, run_id):
        return read_ledger(spark, lake, run_id)
    batch_id = layers.new_build_id()
    for name, kind in (("fault", "string"), ("origin", "string"), ("position", POSITION)):
        if name not in records.columns:
            records = records.withColumn(name, F.lit(None).cast(kind))
    if "feed" not in sources.columns:
        sources = sources.withColumn("feed", F.col("source_id"))
    shared_in_part = "after" in sources.columns
    if not shared_in_part:
        sources = sources.withColumn("after", F.lit(None).cast("timestamp_ntz"))
    readable = sources.where("reason is null and source_id = feed").select("source_id", "schema_name")
    checked = ops.check(records.join(readable, "source_id"), registry)
    text = F.coalesce("fault", F.when(~F.col("is_valid"), ops.error_text(F.col("failed_keys"))))
    error = F.when(F.col("origin").isNotNull(), F.concat("origin", F.lit(": "), text)).otherwise(text)
    staged = stage(checked.select(*BRONZE_COLUMNS, error.alias("error"), "position"), batch_id, lake)
    failure = F.lit(None).cast("string") if failing is None else failing
    staged = staged.withColumn("error", F.coalesce("error", failure))
    write_batch(staged, batch_id, run_at, lake)

    counts = staged_counts(staged)
    if newest is not None:
        counts = counts.drop("newest").join(newest.select("source_id", "newest"), "source_id", "full_outer")
    counts = sources.select("source_id", "feed").join(counts.withColumnRenamed("source_id", "feed"), "feed").drop("feed")
    if shared_in_part:
        part = records_after(staged, sources.where("after is not null"))
        counts = counts.join(part, "source_id", "left").select(
            "source_id", "newest", "offsets", *(F.coalesce(f"_{c}", c).alias(c) for c in ("accepted", "rejected")))
    reason = F.coalesce("reason", failure)
    entries = sources.join(counts, "source_id", "left").select(
        "source_id", "source_type", "feed", "after", reason.alias("reason"),
        F.when(reason.isNotNull(), "failed").otherwise("full" if full else "ok").alias("status"),
        F.coalesce("accepted", F.lit(0)).alias("accepted"), F.coalesce("rejected", F.lit(0)).alias("rejected"),
        F.greatest("since", F.when(reason.isNull(), F.col("newest"))).alias("cursor"),
        F.when(reason.isNull(), F.col("offsets")).alias("offsets"))
    entries = commit(entries, lake, run_id, run_at, job, batch_id)
    for row in entries.where("reason is not null").select("source_id", "reason").limit(100).collect():
        log.warning("source %s failed: %s", row.source_id, row.reason)
    return entries


def outcomes() -> list[Column]:
    """How many records were ``accepted`` and how many ``rejected``."""
    return [F.count_if(F.col("error").isNull()).alias("accepted"), F.count_if(F.col("error").isNotNull()).alias("rejected")]


def staged_counts(staged: DataFrame) -> DataFrame:
    """Per source: outcomes, the newest ``ingested_at``, and ``offsets``, the range read of each topic partition.

    Staged records are read once: they are summed by topic partition, and these few sums by source. ``offsets`` is
    null where no record has a position.
    """
    placed = F.col("position").isNotNull().alias("placed")
    parts = staged.groupBy("source_id", placed, "position.topic", "position.partition").agg(
        F.min("position.offset").alias("first_offset"), F.max("position.offset").alias("last_offset"), *outcomes(), F.max("ingested_at").alias("newest"))
    ranges = F.collect_list(F.when(F.col("placed"), F.struct("topic", "partition", "first_offset", "last_offset", "accepted", "rejected")))
    return parts.groupBy("source_id").agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"), F.max("newest").alias("newest"),
        F.when(F.bool_or("placed"), F.sort_array(ranges)).alias("offsets"))


def records_after(staged: DataFrame, sources: DataFrame) -> DataFrame:
    """``_accepted`` and ``_rejected`` records of each source: those of its feed stamped later than its ``after``.

    Cursors are sorted in among the times of a feed's records, and each takes the sum of what is newer.
    """
    feed = F.col("source_id").alias("feed")
    times = (staged.join(sources.select(F.col("feed").alias("source_id")).distinct(), "source_id", "left_semi")
             .groupBy(feed, F.col("ingested_at").alias("after")).agg(*outcomes()))
    newer = Window.partitionBy("feed").orderBy(F.desc("after"), F.col("source_id").isNull())
    sums = [F.coalesce(F.sum(c).over(newer), F.lit(0)).alias(f"_{c}") for c in ("accepted", "rejected")]
    return times.unionByName(sources.select("source_id", "feed", "after"), allowMissingColumns=True).select("source_id", *sums).where("source_id is not null")


def with_feeds(sources: DataFrame, place: Column) -> DataFrame:
    """``sources`` with the ``feed`` that each reads: readable sources share one where schema and ``place`` are the same.

    A feed has the smallest id among its sources. Where ``place`` is null, a source has a feed of its own.
    """
    alone = F.when(place.isNull() | F.col("reason").isNotNull(), F.col("source_id"))
    return sources.withColumn("feed", F.min("source_id").over(Window.partitionBy("source_type", "schema_name", place, alone)))


def feeds(sources: DataFrame) -> DataFrame:
    """A row for each readable feed, shaped like a source; ``since`` is the oldest cursor of its sources, null if one has none."""
    oldest = F.when(F.count_if(F.col("since").isNull()) == 0, F.min("since")).alias("since")
    same = [F.min_by(c, "source_id").alias(c) for c in ("source_type", "schema_name", "config", "reason")]
    return sources.where("reason is null").groupBy(F.col("feed").alias("source_id")).agg(oldest, *same)


def run_sources(registrations: DataFrame, lake: Lake, every_type: bool = False) -> DataFrame:
    """The newest registration of each source with its saved cursor, and why it can't be read, if so.

    The list is written once for the run. The planner then knows its size, and where it is short, records
    meet it where they lie and aren't all sent across the network for it.
    """
    spark = registrations.sparkSession
    supported = F.lit(every_type) | F.coalesce(F.col("source_type").isin(*ops.SUPPORTED_TYPES), F.lit(False))
    cursors = load_watermarks(spark, lake).select("source_id", F.col("last_processed").alias("since"))
    sources = current_sources(registrations).join(cursors, "source_id", "left").select(
        "source_id", "source_type", "schema_name", "config", "since",
        F.when(~supported, F.concat(F.lit("unsupported source type "), F.coalesce("source_type", F.lit("null")))).alias("reason"))
    return layers.write_table(sources, f"{new_run_dir(spark, 'run_sources')}/sources")


def after_cursor(rows: DataFrame, sources: DataFrame, column: str) -> DataFrame:
    """Rows of readable ``sources`` whose ``column`` is strictly after the source's cursor; all where it has none.

    Where every source has a cursor, the oldest one is a plain condition that reaches the scan.
    """
    sources = sources.where("reason is null").select("source_id", "since")
    oldest, without = sources.agg(F.min("since"), F.count_if(F.col("since").isNull())).first()
    if oldest is not None and not without:
        rows = rows.where(F.col(column) > F.lit(oldest).cast("timestamp_ntz"))
    return rows.join(sources, "source_id").where(F.col("since").isNull() | (F.col(column) > F.col("since"))).drop("since")


@dataclass
class IngestRun:
    run_id: str
    per_source: DataFrame
    summary: DataFrame
    cursors: DataFrame


def run_ingestion(spark: SparkSession, registrations: DataFrame, raw: DataFrame, lake: Lake,
                  registry: SchemaRegistry | None = None, run_time: dt.datetime | None = None,
                  failing: dict[str, str] | Column | None = None, every_type: bool = False,
                  run_id: str | None = None) -> IngestRun:
    """One scheduled run over staged raw records of every registered source.

    ``failing`` gives the error raised after staging (for example a failed bronze write), by source
    id or as a column over ``source_id``; such a source dead-letters its rows with that text, lands
    nothing and keeps its cursor. ``every_type`` also takes the staged rows of sources whose type no
    reader supports. A run that was done under its ``run_id`` is not repeated.
    """
    run_id = run_id or layers.new_build_id()
    if isinstance(failing, dict):
        failing = F.create_map(*[F.lit(x) for pair in failing.items() for x in pair])[F.col("source_id")] if failing else None
    sources = run_sources(registrations, lake, every_type)
    done = land_run(lake, "ingest", run_id, run_time or utc_now(), sources, after_cursor(raw, sources, "ingested_at"), registry, failing)
    per_source = done.select("source_id", F.col("accepted").alias("records_read"), F.col("rejected").alias("errors"), "status")
    return IngestRun(run_id, per_source, ops.run_summary(per_source), done.select("source_id", "cursor"))


def scheduled_ingest(spark: SparkSession, tables_dir: str, run_times: list[dt.datetime] | None = None,
                     lake_root: str | None = None) -> DataFrame:
    """Runs at ``run_times`` over one lake, each over the records staged by then and from the saved cursors.

    Returns the counts and the cursor of every source after each run. A schedule
    that is started again in its lake repeats no run that was done.
    """
    lake = Lake(lake_root or new_run_dir(spark, "scheduled_ingest"))
    registrations, raw = (load_table(spark, tables_dir, name) for name in ("source_registry", "raw_records"))
    run_ids = []
    for at in run_times or YEARLY_RUNS:
        time = F.lit(at).cast("timestamp_ntz")
        run = run_ingestion(spark, registrations, raw.where(F.col("ingested_at") < time), lake, run_time=at,
                            run_id=f"scheduled_{at:%Y%m%d_%H%M%S}")
        run_ids.append(run.run_id)
    done = read_ledger(spark, lake).where(F.col("run_id").isin(run_ids) & F.col("source_id").isNotNull())
    return done.select("run_at", "source_id", F.col("accepted").alias("records_read"), F.col("rejected").alias("errors"), "status", "cursor")


def recover_failed_runs(spark: SparkSession, tables_dir: str, run_times: list[dt.datetime] | None = None,
                        failing_runs: Iterable[dt.datetime] = (dt.datetime(2027, 1, 1),), lake_root: str | None = None) -> DataFrame:
    """Scheduled runs of which some fail after validation; what each run landed, dead-lettered and took back.

    The run after a failed one reads the same rows again and withdraws their dead letters, so each row
    stands in one place. ``open_letters`` are the source's dead letters that stand after the run.
    """
    lake = Lake(lake_root or new_run_dir(spark, "recover_failed_runs"))
    registrations, raw = (load_table(spark, tables_dir, name) for name in ("source_registry", "raw_records"))
    for at in run_times or YEARLY_RUNS:
        failure = F.lit("run failed after validation: storage unavailable") if at in failing_runs else None
        run_ingestion(spark, registrations, raw.where(F.col("ingested_at") < F.lit(at).cast("timestamp_ntz")), lake, run_time=at,
                      failing=failure, run_id=f"scheduled_{at:%Y%m%d_%H%M%S}")
    in_order = Window.partitionBy("source_id").orderBy("run_no")
    failed = F.when(F.col("status") == "failed", F.col("rejected")).otherwise(0)
    runs = read_ledger(spark, lake).where(F.col("source_type").isin(*ops.SUPPORTED_TYPES))
    return runs.select("run_at", "source_id", F.col("accepted").alias("landed"), F.col("rejected").alias("dead_lettered"),
                       F.lag(failed, 1, 0).over(in_order).cast("long").alias("withdrawn"),
                       (F.sum(F.col("rejected") - failed).over(in_order) + failed).cast("long").alias("open_letters"))


def ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled ingestion run into a fresh lake; per-source accepted and rejected counts."""
    lake = new_lake(spark, tables_dir, "ingest")
    run = run_ingestion(spark, load_table(spark, tables_dir, "source_registry"),
                        load_table(spark, tables_dir, "raw_records"), lake)
    return run.per_source


def ingest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row summary of a scheduled ingestion run."""
    lake = new_lake(spark, tables_dir, "ingest")
    run = run_ingestion(spark, load_table(spark, tables_dir, "source_registry"),
                        load_table(spark, tables_dir, "raw_records"), lake)
    return run.summary


# Example failure used by the quarantine job: the hot stream source fails
# after its batch was staged.
EXAMPLE_FAILURES = {"stream_web_events": "bronze write failed after staging: storage unavailable"}


def quarantine_batch(spark: SparkSession, tables_dir: str,
                     failing: dict[str, str] | None = None) -> DataFrame:
    """Per source with staged rows: rows landed and rows dead-lettered.

    Every raw row of a registered source is staged (no cursor); sources in
    ``failing`` land nothing and keep their cursor.
    """
    lake = Lake(new_run_dir(spark, "quarantine"))
    run = run_ingestion(spark, load_table(spark, tables_dir, "source_registry"),
                        load_table(spark, tables_dir, "raw_records"), lake,
                        failing=EXAMPLE_FAILURES if failing is None else failing, every_type=True)
    return (run.per_source.where((F.col("records_read") + F.col("errors")) > 0)
            .select("source_id", F.when(F.col("status") == "ok", F.col("records_read"))
                    .otherwise(F.lit(0)).cast("long").alias("landed"),
                    F.when(F.col("status") == "ok", F.col("errors"))
                    .otherwise(F.col("records_read") + F.col("errors")).cast("long")
                    .alias("dead_lettered")))


def advance_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's next cursor from the rows a run reads, never moving back."""
    raw = load_table(spark, tables_dir, "raw_records")
    wm = load_table(spark, tables_dir, "watermarks")
    read = ops.new_since_cursor(raw, wm)
    return ops.advance_watermarks(read, wm)


def late_rows_behind_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stamped at or before their source's cursor, which a strict load misses."""
    return ops.late_rows(load_table(spark, tables_dir, "raw_records"),
                         load_table(spark, tables_dir, "watermarks"))


# ---- dead letters ----------------------------------------------------------------------

def dlq_read(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The first dead letters in file-name order (by source, then oldest)."""
    return dlq.first_entries(load_table(spark, tables_dir, "dead_letters"), limit)


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters per source and error message, for triage."""
    return dlq.error_summary(load_table(spark, tables_dir, "dead_letters"))


def replay_entries(spark: SparkSession, dead_letters: DataFrame, sources: DataFrame, lake: Lake,
                   registry: SchemaRegistry | None = None, replayed: Iterable[str] = ()) -> DataFrame:
    """Revalidate entries and land those that now pass, each once in the life of the lake.

    Skipped are the file names in ``replayed`` and those that an earlier replay landed. Bronze rows
    keep the name of the entry they came from, so both are committed together. Of a lake's own dead letters,
    give those of ``read_dead_letters(final=True)``: the next run reads the others again itself.
    """
    names = F.col("metadata")["replayed_from"].alias("filename")
    done = read_bronze(spark, lake).where(F.col("batch_id").startswith("replay_")).select(names)
    given = spark.createDataFrame([(name,) for name in replayed], "filename string")
    pending = dlq.pending_entries(dead_letters, done.unionByName(given))
    checked = ops.validate(pending.withColumnRenamed("original_data", "data"), sources, registry)
    batch_id = f"replay_{layers.new_build_id()}"
    staged = stage(checked.select("data", "source_id", F.col("failed_at").alias("ingested_at"), "filename", "is_valid", "failed_keys",
                                  F.create_map(F.lit("replayed_from"), F.col("filename")).alias("metadata"),
                                  F.lit(None).cast("string").alias("error")), batch_id, lake)
    now = utc_now()
    write_batch(staged.where("is_valid"), batch_id, now, lake)
    landed = staged.where("is_valid").groupBy("source_id").agg(F.count(F.lit(1)).alias("accepted"))
    commit(landed.select("source_id", "accepted", F.lit(0).alias("rejected"), F.lit("ok").alias("status")), lake, batch_id, now, "replay", batch_id)
    return staged.select("filename", "source_id", F.col("is_valid").alias("replayed"),
                         F.when(~F.col("is_valid"), F.col("failed_keys")).otherwise(
                             F.array().cast("array<string>")).alias("failed_keys"))


def replay_dead_letters(spark: SparkSession, tables_dir: str, replayed: Iterable[str] = (), lake_root: str | None = None) -> DataFrame:
    """Retry every dead letter that is pending and not among ``replayed``, and land those that now pass."""
    lake = Lake(lake_root or new_run_dir(spark, "replay"))
    return replay_entries(spark, load_table(spark, tables_dir, "dead_letters"),
                          current_source_list(spark, tables_dir), lake, replayed=replayed)


# ---- batch metrics -------------------------------------------------------------------------

def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily record and error counts and exact p50/p99 latency per source."""
    return ops.batch_metrics(load_table(spark, tables_dir, "raw_records"),
                             load_table(spark, tables_dir, "dead_letters"))


def batch_metrics_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily record counts and sketch-based p50/p99 latency per source, for very large days."""
    return ops.batch_metrics(load_table(spark, tables_dir, "raw_records"), None, exact=False)


# ---- file sources -----------------------------------------------------------------------------

def object_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed objects each file source reads (bucket, prefix and format match)."""
    matched = files.object_scan(load_table(spark, tables_dir, "object_files"), current_source_list(spark, tables_dir))
    return matched.select("source_id", "path", "modified_at", "size")


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of whole-file JSON objects, one per array element."""
    return files.json_scan(load_table(spark, tables_dir, "object_files"))


def csv_scan(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """CSV records; ragged lines are also written to dead letters."""
    rows = files.csv_scan(load_table(spark, tables_dir, "object_files"))
    out = lake_root or new_run_dir(spark, "csv_scan")
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    now = utc_now()
    ragged = rows.where("malformed").select(
        F.col("raw_line").alias("original_data"), F.lit(None).cast("string").alias("source_id"),
        F.concat(F.lit("ragged CSV line "), F.col("line_no").cast("string"), F.lit(" of "),
                 F.col("path")).alias("error"),
        F.lit(now).cast("timestamp_ntz").alias("failed_at"),
        F.concat(F.lit("csv_"), F.date_format(F.lit(now), "yyyyMMdd_HHmmss_SSSSSS"),
                 F.lit("_"), F.col("line_no").cast("string"), F.lit("_"), F.md5("path"), F.lit(".json")).alias("filename"))
    ragged.write.mode("append").parquet(f"{out}/dead_letters")
    return rows


def incremental_files(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """New objects per file source; the source's cursor moves to the newest one read."""
    matched = files.object_scan(load_table(spark, tables_dir, "object_files"), current_source_list(spark, tables_dir))
    lake = Lake(lake_root or new_run_dir(spark, "incremental_files"))
    # A lake that was read before has cursors of its own; the first run starts from the table.
    first = layers.current_build(spark, lake.watermarks) is None
    wm = load_table(spark, tables_dir, "watermarks") if first else load_watermarks(spark, lake)
    new = files.incremental_objects(matched, wm)
    run = f"{lake.root}/new_objects/{layers.new_build_id()}"
    new.write.parquet(run)
    new = spark.read.parquet(run)
    read = new.select("source_id", F.col("modified_at").alias("ingested_at"))
    save_watermarks(spark, lake, ops.advance_watermarks(read, wm, default_key="modified_at"))
    return new


def file_records(matched: DataFrame) -> DataFrame:
    """Records of matched objects: JSON elements and CSV rows as JSON object text."""
    keep = ("source_id", "modified_at")
    js = files.json_scan(matched, keep=keep).select(
        *keep, "path", F.col("record").alias("data"), "malformed")
    cs = files.csv_scan(matched, keep=keep, with_record=True)
    cs = cs.select(*keep, "path", F.coalesce("record", "raw_line").alias("data"), "malformed")
    return js.unionByName(cs)


def landable_files(matched: DataFrame) -> DataFrame:
    """``file_records`` in the bronze envelope, stamped with their object's time and key."""
    return file_records(matched).select(
        F.coalesce("data", F.lit("")).alias("data"), "source_id", F.col("modified_at").alias("ingested_at"),
        F.create_map(F.lit("key"), files.object_key(F.col("path"))).alias("metadata"),
        F.when(F.col("malformed"), ops.error_text(F.array(F.lit("$")))).alias("fault"), F.concat(F.lit("object "), "path").alias("origin"))


def land_files(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
               registry: SchemaRegistry | None = None) -> DataFrame:
    """File ingestion: per (source, object) accepted and rejected record counts.

    Every call reads all objects again, and what it lands takes the place of what the last one did.
    """
    lake = Lake(lake_root or new_run_dir(spark, "land_files"))
    sources = with_feeds(run_sources(load_table(spark, tables_dir, "source_registry"), lake).where("source_type = 's3'"), files.place())
    matched = files.object_scan(load_table(spark, tables_dir, "object_files"), feeds(sources))
    done = land_run(lake, "land_files", layers.new_build_id(), utc_now(), sources, landable_files(matched), registry, full=True)
    return object_counts(matched, done, lake).drop("modified_at")


def object_counts(matched: DataFrame, done: DataFrame, lake: Lake) -> DataFrame:
    """Accepted and rejected records of each source's objects in a run, from what the run staged.

    ``matched`` are the objects of its feeds, ``done`` its ledger rows.
    """
    objects = matched.select("source_id", "path", "modified_at", files.object_key(F.col("path")).alias("key"))
    batch = done.select("batch_id").first()
    if batch is None:  # no source, so no object either
        return objects.select("source_id", "path", "modified_at", *(F.lit(0).cast("long").alias(c) for c in ("accepted", "rejected")))
    counts = matched.sparkSession.read.parquet(lake.staging(batch.batch_id)).groupBy("source_id", F.col("metadata")["key"].alias("key")).agg(
        F.count_if(F.col("error").isNull()).alias("accepted"), F.count_if(F.col("error").isNotNull()).alias("rejected"))
    counted = objects.join(counts, ["source_id", "key"], "left").withColumnRenamed("source_id", "feed")
    return counted.join(done.select("source_id", "feed"), "feed").select(
        "source_id", "path", "modified_at", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("accepted", "rejected")))


# ---- REST and message sources ---------------------------------------------------------------

def rest_unwrap(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Records of fetched REST pages; failed runs are written next to them and logged."""
    records, failed = rest.unwrap_pages(load_table(spark, tables_dir, "rest_pages"),
                                        current_source_list(spark, tables_dir))
    out = lake_root or new_run_dir(spark, "rest_unwrap")
    failed.write.mode("overwrite").parquet(f"{out}/failed_runs")
    n_failed = spark.read.parquet(f"{out}/failed_runs").count()
    if n_failed:
        log.warning("%d REST fetch runs failed; see %s/failed_runs", n_failed, out)
    return records


def rest_failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """REST fetch runs that failed, with their first page of bad status, to be fetched again."""
    return rest.unwrap_pages(load_table(spark, tables_dir, "rest_pages"), current_source_list(spark, tables_dir))[1]


def validate_responses(spark: SparkSession, tables_dir: str, schema: dict | None = None) -> DataFrame:
    """Whether each successful REST response meets a nested JSON Schema as a whole, and what is wrong where it doesn't.

    The default schema takes a list of events, or an object that holds one under ``data``.
    """
    pages = load_table(spark, tables_dir, "rest_pages").where("status = 200")
    parsed = pages.select("source_id", "request_url", "fetched_at", F.col("page").cast("int"), payload.parse("body").alias("_v"))
    found = parsed.withColumn("_faults", json_schema.faults(F.col("_v"), schema or json_schema.EVENT_RESPONSE))
    error = F.when(F.col("_v").isNull(), "body is not valid JSON").when(F.size("_faults") > 0, F.array_join("_faults", "; "))
    return found.withColumn("error", error).select("source_id", "request_url", "fetched_at", "page", F.col("error").isNull().alias("is_valid"), "error")


def kafka_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message values decoded as UTF-8 JSON, with offset and partition metadata."""
    return decode_messages(load_table(spark, tables_dir, "kafka_messages")).drop("timestamp", "value")


# ---- user-defined and database sources ----------------------------------------------------

def read_custom(spark: SparkSession, source_cls, options: dict[str, str]) -> DataFrame:
    """Read a user-defined Python data source registered under its name."""
    from lakeline.sources import custom
    fmt = custom.register(spark, source_cls)
    return spark.read.format(fmt).options(**options).load()


def custom_source(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Records of a user-defined source (line-delimited JSON objects), validated and landed."""
    from lakeline.sources.custom import JsonLinesObjects
    from lakeline.tables import table_path
    now = utc_now()
    records = read_custom(spark, JsonLinesObjects, {
        "path": table_path(tables_dir, "object_files"), "source_id": "jsonl_objects",
        "ingested_at": now.isoformat()})
    lake = Lake(lake_root or new_run_dir(spark, "custom_source"))
    checked = ops.validate(records, current_source_list(spark, tables_dir))
    batch_id = layers.new_build_id()
    staged = stage(checked.withColumn("error", F.when(~F.col("is_valid"), ops.error_text(F.col("failed_keys")))), batch_id, lake)
    write_batch(staged, batch_id, now, lake)
    counts = staged.groupBy("source_id").agg(F.count_if("is_valid").alias("accepted"), F.count_if(~F.col("is_valid")).alias("rejected"))
    commit(counts.withColumn("status", F.lit("full")), lake, batch_id, now, "custom_source", batch_id)
    return staged.select(*BRONZE_COLUMNS, "is_valid", "failed_keys")


def database_load(spark: SparkSession, table: DataFrame, sources: DataFrame, watermarks: DataFrame,
                  lake: Lake, cursor_column: str = "updated_at") -> DataFrame:
    """Incremental load of database sources; cursors are saved after the rows are written.

    ``table`` holds the rows of every database source (``source_id``,
    ``cursor_column``, ``data``). A row loads when its cursor column is
    strictly after the source's saved cursor, or always on a first run.
    Returns per source the rows loaded and the new cursor.
    """
    from lakeline.sources.jdbc import incremental_rows
    db_sources = sources.where(F.col("source_type") == "sql_database").select("source_id", "source_type")
    loaded = incremental_rows(table.join(db_sources.select("source_id"), "source_id", "left_semi"), watermarks, cursor_column)
    batch_id, now = layers.new_build_id(), utc_now()
    staged = stage(loaded.select("data", "source_id", F.col(cursor_column).alias("ingested_at"),
                                 F.create_map().cast("map<string,string>").alias("metadata"), F.lit(None).cast("string").alias("error")), batch_id, lake)
    write_batch(staged, batch_id, now, lake)
    stats = staged.groupBy("source_id").agg(F.count(F.lit(1)).alias("accepted"), F.max("ingested_at").alias("newest"))
    out = (db_sources.join(stats, "source_id", "left").join(watermarks.select("source_id", "last_processed"), "source_id", "left")
           .select("source_id", "source_type", F.coalesce("accepted", F.lit(0)).alias("accepted"), F.lit(0).alias("rejected"),
                   F.greatest("newest", "last_processed").alias("cursor"), F.lit("ok").alias("status")))
    return commit(out, lake, batch_id, now, "database_load", batch_id).select(
        "source_id", F.col("accepted").alias("loaded"), F.col("cursor").alias("new_cursor"))
