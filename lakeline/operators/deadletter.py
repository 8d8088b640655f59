"""Dead letters: rejected records kept for inspection and replay.

Entries are rows of (original_data, source_id, error, failed_at, filename);
``filename`` identifies an entry and sorts by source, then time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DLQ_COLUMNS = ["original_data", "source_id", "error", "failed_at", "filename", "entry_id"]


def entry_filename(source_id: Column, failed_at: Column, entry_id: Column) -> Column:
    """``{source_id}_{YYYYmmdd_HHMMSS_micros}_{entry}.json``: rejects of one moment differ in their entry id."""
    return F.concat(F.coalesce(source_id, F.lit("unknown")), F.lit("_"), F.date_format(failed_at, "yyyyMMdd_HHmmss_SSSSSS"),
                    F.lit("_"), F.substring(entry_id, 1, 16), F.lit(".json"))


def to_dead_letters(rejected: DataFrame, error: Column, failed_at: dt.datetime,
                    keep: tuple[str, ...] = ("batch_id",), entry: Column | None = None) -> DataFrame:
    """Dead-letter rows for ``rejected`` records (columns data, source_id, ...).

    ``rejected`` carries ``batch_id``. ``entry_id`` tells apart entries that
    share one file name stamp, and is stable when the batch is written again.
    ``entry`` numbers the rows of a batch, so that equal records stay entries of their own.
    """
    ts = F.lit(failed_at).cast("timestamp_ntz")
    ident = F.md5(F.concat_ws("|", F.col("batch_id"), F.col("source_id"), F.col("data"),
                              F.col("ingested_at").cast("string"),
                              F.coalesce(F.to_json("metadata"), F.lit("")), *([] if entry is None else [entry.cast("string")])))
    return rejected.select(
        F.col("data").alias("original_data"), "source_id", error.alias("error"),
        ts.alias("failed_at"), entry_filename(F.col("source_id"), ts, ident).alias("filename"),
        ident.alias("entry_id"), *keep)


def first_entries(dead_letters: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` entries with the smallest file names; repeated listings count once.

    Planned as a per-partition top-k followed by a merge, never a full sort.
    """
    return (dead_letters.dropDuplicates(["filename"])
            .orderBy("filename").limit(limit)
            .select("filename", "source_id", "error", "failed_at", "original_data"))


def pending_entries(dead_letters: DataFrame, replayed: DataFrame | None) -> DataFrame:
    """Distinct entries not yet replayed."""
    entries = dead_letters.dropDuplicates(["filename"])
    if replayed is not None:
        entries = entries.join(replayed.select("filename"), "filename", "left_anti")
    return entries


def error_summary(dead_letters: DataFrame) -> DataFrame:
    """Per source and error message: distinct entries, first and last failure.

    An entry's error text can hold several messages joined by '; '; each
    message counts once per entry. Entries without an error text count
    under a NULL message. Aggregation is partial, so a source with many
    entries is combined map-side.
    """
    entries = dead_letters.dropDuplicates(["filename"])
    messages = F.explode_outer(F.array_distinct(F.split(F.col("error"), "; ")))
    return (entries.select("source_id", "filename", "failed_at", messages.alias("message"))
            .groupBy("source_id", "message")
            .agg(F.count(F.lit(1)).cast("long").alias("entries"),
                 F.min("failed_at").alias("first_failed_at"),
                 F.max("failed_at").alias("last_failed_at")))
