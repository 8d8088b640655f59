"""Watching what sources deliver: missing days, payload fields and expected volume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.functions import payload


def data_gaps(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Stretches of days up to ``as_of`` on which a source that had delivered before delivered nothing.

    Only days with records are compared, each with the next one of its source,
    so silent days never reach the window.
    """
    active = fact.where((F.col("record_count") > 0) & (F.col("date_key") <= F.lit(as_of)))
    following = F.lead("date_key").over(Window.partitionBy("source_id").orderBy("date_key"))
    end = F.date_sub(F.coalesce("_next", F.date_add(F.lit(as_of), 1)), 1)
    return (active.select("source_id", "date_key", following.alias("_next"))
            .select("source_id", F.date_add("date_key", 1).alias("gap_start"), end.alias("gap_end"),
                    F.datediff(end, "date_key").alias("days"), (end == F.lit(as_of)).alias("ongoing"))
            .where("days > 0"))


def _json_type(value: Column) -> Column:
    kind = payload.kind(value)
    return (F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def payload_fields(records: DataFrame) -> DataFrame:
    """Per source, each top-level payload field and JSON type: records, first and last time, and records since.

    Records that are no JSON object are left out. To count later records, each
    one is placed between the last times of its source's fields; only the
    counts between two such times are shuffled, however many records a source has.
    """
    objects = (records.select("source_id", "ingested_at", payload.parse("data").alias("_v"))
               .where(payload.is_object(F.col("_v"))))
    entries = objects.select("source_id", "ingested_at", F.explode(F.col("_v").cast("map<string,variant>")).alias("field", "_value"))
    fields = (entries.groupBy("source_id", "field", _json_type(F.col("_value")).alias("json_type"))
              .agg(F.count(F.lit(1)).alias("records"), F.min("ingested_at").alias("first_seen"),
                   F.max("ingested_at").alias("last_seen")))
    ends = fields.groupBy("source_id").agg(F.sort_array(F.collect_set("last_seen")).alias("_ends"))
    passed = F.size(F.filter("_ends", lambda end: end < F.col("ingested_at")))
    placed = (objects.select("source_id", "ingested_at").join(ends, "source_id")
              .groupBy("source_id", passed.alias("_passed")).agg(F.count(F.lit(1)).alias("_n")))
    counts = placed.groupBy("source_id").agg(F.collect_list(F.struct("_passed", "_n")).alias("_counts"))
    since = F.aggregate(F.filter("_counts", lambda c: c["_passed"] >= F.array_position("_ends", F.col("last_seen"))),
                        F.lit(0).cast("long"), lambda total, c: total + c["_n"])
    return (fields.join(ends.join(counts, "source_id"), "source_id")
            .select("source_id", "field", "json_type", "records", "first_seen", "last_seen", since.alias("later_records")))


def forecast_volume(fact: DataFrame, as_of: dt.date, horizon: int = 14, weeks: int = 8) -> DataFrame:
    """Expected records of each source on the ``horizon`` days after ``as_of``.

    A day's forecast is the mean of the same weekday over the last ``weeks``
    weeks; ``low`` and ``high`` lie two standard deviations around it, ``low`` at
    0 or above. Days before a source's first delivery don't count, and sources
    that never delivered have no forecast.
    """
    first = F.min(F.when(F.col("record_count") > 0, F.col("date_key"))).over(Window.partitionBy("source_id"))
    past = (fact.where(F.col("date_key") <= F.lit(as_of)).select("source_id", "date_key", "record_count", first.alias("_first"))
            .where((F.col("date_key") >= F.col("_first")) & (F.col("date_key") > F.lit(as_of - dt.timedelta(weeks=weeks)))))
    usual = past.groupBy("source_id", F.weekday("date_key").alias("_weekday")).agg(
        F.avg("record_count").alias("expected_records"), F.coalesce(F.stddev_pop("record_count"), F.lit(0.0)).alias("_spread"),
        F.count(F.lit(1)).alias("based_on_days"))
    ahead = F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=horizon)), F.expr("INTERVAL 1 DAY"))
    return (usual.withColumn("date_key", F.explode(F.filter(ahead, lambda day: F.weekday(day) == F.col("_weekday"))))
            .select("source_id", "date_key", "expected_records",
                    F.greatest(F.lit(0.0), F.col("expected_records") - 2 * F.col("_spread")).alias("low"),
                    (F.col("expected_records") + 2 * F.col("_spread")).alias("high"), "based_on_days"))
