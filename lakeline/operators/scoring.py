"""Scoring rows with a fitted model, prediction statistics and drift."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the numeric columns of ``df``, except ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def numeric_features(df: DataFrame, ids: tuple[str, ...] = ("date_key", "source_id")) -> DataFrame:
    """Identifiers plus every numeric column, with NULL numbers replaced by 0."""
    cols = numeric_columns(df, exclude=ids)
    return df.select(*ids, *[F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c)
                             for c in cols])


def predict(rows: DataFrame, model: PipelineModel | None, model_version: int | None,
            features: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns of the original rows with ``prediction`` and ``model_version``.

    The model sees the rows with missing numbers filled with 0; the output
    keeps the original values. Without a model every prediction is 0.0 and
    the version is NULL.
    """
    if model is None:
        return rows.select(*keep, F.lit(0.0).alias("prediction"),
                           F.lit(None).cast("int").alias("model_version"))
    originals = [F.col(c).alias(f"_keep_{c}") for c in keep]
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]
    scored = model.transform(rows.select(*originals, *filled))
    return scored.select(*[F.col(f"_keep_{c}").alias(c) for c in keep],
                         F.col("prediction").cast("double"),
                         F.lit(model_version).cast("int").alias("model_version"))


def prediction_stats(scored: DataFrame, group_by: list[str]) -> DataFrame:
    """Per group: prediction count, mean, population deviation, range, and accuracy
    against non-NULL actuals (MAE, MSE, RMSE, R²)."""
    e = F.col("prediction") - F.col("actual")
    has = F.col("actual").isNotNull()
    n_act = F.count_if(has)
    sse = F.sum(F.when(has, e * e))
    sst = F.var_pop(F.col("actual")) * F.count(F.col("actual"))
    return scored.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("prediction").alias("mean_prediction"),
        F.stddev_pop("prediction").alias("std_prediction"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        n_act.cast("long").alias("n_actual"),
        F.avg(F.when(has, F.abs(e))).alias("mae"),
        F.avg(F.when(has, e * e)).alias("mse"),
        F.sqrt(F.avg(F.when(has, e * e))).alias("rmse"),
        F.when(sst > 0, 1.0 - sse / sst).alias("r2"))


def detect_drift(scored: DataFrame, baseline: F.Column, current: F.Column,
                 threshold: float = 0.1, key: str = "source_id",
                 absolute_baseline: bool = False) -> DataFrame:
    """(key, metric) pairs whose mean or deviation moved more than ``threshold``.

    change = |current - baseline| / baseline. By default the baseline keeps
    its sign, so a negative baseline never alerts; ``absolute_baseline``
    divides by its magnitude. Pairs with a missing value or a zero baseline
    are skipped. One pass computes both periods per key.
    """
    p = F.col("prediction")
    stats = scored.groupBy(key).agg(
        F.avg(F.when(baseline, p)).alias("b_mean"), F.stddev_pop(F.when(baseline, p)).alias("b_std"),
        F.avg(F.when(current, p)).alias("c_mean"), F.stddev_pop(F.when(current, p)).alias("c_std"))
    pairs = stats.select(key, F.explode(F.array(
        F.struct(F.lit("mean").alias("metric"), F.col("b_mean").alias("baseline"),
                 F.col("c_mean").alias("current")),
        F.struct(F.lit("std").alias("metric"), F.col("b_std").alias("baseline"),
                 F.col("c_std").alias("current")))).alias("m")).select(key, "m.*")
    denom = F.abs(F.col("baseline")) if absolute_baseline else F.col("baseline")
    change = F.abs(F.col("current") - F.col("baseline")) / denom
    return (pairs.where(F.col("baseline").isNotNull() & F.col("current").isNotNull()
                        & (F.col("baseline") != 0))
            .withColumn("change", change)
            .where(F.col("change") > threshold))
