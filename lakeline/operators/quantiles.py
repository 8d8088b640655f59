"""Exact per-group percentiles that stay distributed for very large groups.

Spark's ``percentile`` aggregate merges all distinct values of a group in one
reducer, so a group holding a large share of the rows would have to fit in one
task's memory. Here rows are range-partitioned on (group, value), which splits a
large group over many partitions in value order; per-(group, partition) counts
(a small table) locate the partition and local rank of each needed order
statistic, and only rows inside that partition are ranked. Values between ranks
are interpolated linearly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeline.session import checkpoint_root


def exact_percentiles(df: DataFrame, group_cols: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """One row per group with a non-NULL value: group columns and one column per prob."""
    vals = df.select(*group_cols, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    return _ranked_percentiles(vals, group_cols, probs)


def _ranked_percentiles(vals: DataFrame, group_cols: list[str], probs: dict[str, float]) -> DataFrame:
    checkpoint_root(vals.sparkSession)
    # Stage the range-partitioned rows once so partition ids stay consistent.
    ranged = (vals.repartitionByRange(*[F.col(c) for c in group_cols], F.col("_x"))
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    per_part = ranged.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*group_cols).orderBy("_pid")
    # At most one row per (group, partition): a group spans few partitions.
    spans = (per_part
             .withColumn("_end", F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_n", F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
             .withColumn("_start", F.col("_end") - F.col("_cnt")))
    targets = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            targets.append(spans.select(
                *group_cols, "_pid", F.lit(name).alias("_q"), F.lit(side).alias("_side"),
                (pos - F.floor(pos)).alias("_frac"), rank.cast("long").alias("_rank"),
                "_start", "_end"))
    wanted = (reduce(DataFrame.unionByName, targets)
              .where((F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_end")))
              .select(*group_cols, "_pid", "_q", "_side", "_frac",
                      (F.col("_rank") - F.col("_start") + 1).alias("_local")))
    local = Window.partitionBy(*group_cols, "_pid").orderBy("_x")
    needed = wanted.select(*group_cols, "_pid").distinct()
    ranked = (ranged.join(needed, [*group_cols, "_pid"], "left_semi")
              .withColumn("_local", F.row_number().over(local)))
    picked = ranked.join(wanted, [*group_cols, "_pid", "_local"], "inner")
    per_q = picked.groupBy(*group_cols, "_q").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_x"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_x"))).alias("_vhi"),
        F.max("_frac").alias("_f"))
    per_q = per_q.withColumn("_v", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_f"))
    return per_q.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in probs])
