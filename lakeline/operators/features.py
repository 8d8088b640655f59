"""Time-series features of the daily fact and a named feature store.

Rolling and lag features are per source, ordered by ``date_key``, over
fact rows (not calendar days). They share one window specification, so
Spark computes all nine in one shuffle and one sort; a source holds one
row per calendar day, which bounds each window partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions.dates import time_feature_columns

WINDOWS = (7, 14, 30)
LAGS = (1, 7, 30)

ROLLING_MEAN_COLUMNS = [f"record_count_rolling_{n}d_mean" for n in WINDOWS]
ROLLING_RATE_COLUMNS = [f"error_rate_rolling_{n}d" for n in WINDOWS]
LAG_COLUMNS = [f"record_count_lag_{k}" for k in LAGS]
MODEL_FEATURES = ROLLING_MEAN_COLUMNS + ROLLING_RATE_COLUMNS + LAG_COLUMNS
TIME_COLUMNS = ["day_of_week", "is_weekend", "month", "day_of_month", "week_of_year"]


def _ordered(key: str = "source_id", order: str = "date_key") -> Window:
    return Window.partitionBy(key).orderBy(order)


def time_features(fact: DataFrame) -> DataFrame:
    """Calendar features of each fact row (weekday with Monday = 0, weekend flag, month, day, ISO week)."""
    return fact.select("date_key", "source_id", *time_feature_columns("date_key"))


def rolling_mean_columns(exclude_current: bool = False):
    """Mean record count over the last 7, 14 and 30 fact rows of the source, current row included unless excluded."""
    end = -1 if exclude_current else 0
    return [F.avg("record_count").over(_ordered().rowsBetween(1 - n, end)).alias(name)
            for n, name in zip(WINDOWS, ROLLING_MEAN_COLUMNS)]


def rolling_rate_columns(exclude_current: bool = False):
    """Errors per 100 records over the same frames; 0 when a frame has no records."""
    end = -1 if exclude_current else 0
    out = []
    for n, name in zip(WINDOWS, ROLLING_RATE_COLUMNS):
        w = _ordered().rowsBetween(1 - n, end)
        r, e = F.sum("record_count").over(w), F.sum("error_count").over(w)
        out.append(F.when(r > 0, e.cast("double") / r * 100.0).otherwise(F.lit(0.0)).alias(name))
    return out


def lag_columns():
    """Record count 1, 7 and 30 fact rows earlier for the same source; NULL before the start."""
    return [F.lag("record_count", k).over(_ordered()).cast("long").alias(name)
            for k, name in zip(LAGS, LAG_COLUMNS)]


def rolling_mean(fact: DataFrame) -> DataFrame:
    """Keys and the three rolling record-count means of each fact row."""
    return fact.select("date_key", "source_id", *rolling_mean_columns())


def rolling_error_rate(fact: DataFrame) -> DataFrame:
    """Keys and the three rolling error rates of each fact row."""
    return fact.select("date_key", "source_id", *rolling_rate_columns())


def lag_features(fact: DataFrame) -> DataFrame:
    """Keys and the three record-count lags of each fact row."""
    return fact.select("date_key", "source_id", *lag_columns())


def all_features(fact: DataFrame, exclude_current: bool = False) -> DataFrame:
    """One row per fact row: keys, label, time features and the nine series features.

    ``exclude_current`` drops the current row from the rolling frames, for
    training without the label leaking into its own features.
    """
    return fact.select("date_key", "source_id", F.col("record_count").cast("long"),
                       *time_feature_columns("date_key"),
                       *rolling_mean_columns(exclude_current),
                       *rolling_rate_columns(exclude_current),
                       *lag_columns())


def aggregate_features(fact: DataFrame) -> DataFrame:
    """Keys and all nine rolling and lag features, the stored aggregate feature set."""
    return fact.select("date_key", "source_id", *rolling_mean_columns(),
                       *rolling_rate_columns(), *lag_columns())


def source_features(fact: DataFrame, sources: DataFrame) -> DataFrame:
    """Per-source statistics of the fact with the source type (NULL when unknown).

    A fact that carries ``source_type`` is grouped by it directly; otherwise
    the (per-source, small) statistics are joined to the dimension.
    """
    typed = "source_type" in fact.columns
    stats = fact.groupBy("source_id", *(["source_type"] if typed else [])).agg(
        F.sum("record_count").cast("long").alias("total_records"),
        F.avg("record_count").alias("avg_records"),
        F.stddev_samp("record_count").alias("std_records"),
        F.sum("error_count").cast("long").alias("total_errors"),
        F.avg("error_count").alias("avg_errors"),
        F.avg("latency_p50_ms").alias("avg_latency_p50"),
        F.avg("latency_p99_ms").alias("avg_latency_p99"))
    # NaN never reaches the output: a one-row deviation is NULL.
    stats = stats.withColumn("std_records", F.when(~F.isnan("std_records"), F.col("std_records")))
    if typed:
        return stats.select(*[c for c in stats.columns if c != "source_type"], "source_type")
    return stats.join(sources.select("source_id", "source_type"), "source_id", "left")


class FeatureStore:
    """Named feature sets stored as Parquet folders under ``root``.

    A small catalog table next to the sets records each save, so listing
    needs no file-system calls.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        (self.spark.range(1).select(F.lit(name).alias("name"),
                                    F.current_timestamp().alias("saved_at"))
         .write.mode("append").parquet(f"{self.root}/_catalog"))
        return self.load(name)

    def load(self, name: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as exc:
            raise KeyError(f"no feature set named {name!r}") from exc

    def list(self) -> list[str]:
        try:
            catalog = self.spark.read.parquet(f"{self.root}/_catalog")
        except AnalysisException:
            return []
        return sorted(r["name"] for r in catalog.select("name").distinct().collect())
