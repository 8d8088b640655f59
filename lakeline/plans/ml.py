"""Training, promotion, scoring and monitoring jobs."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.operators import features as feat
from lakeline.operators import scoring
from lakeline.operators import training as tr
from lakeline.plans import warehouse as W
from lakeline.session import new_run_dir
from lakeline.tables import load_table, read_if_exists

log = logging.getLogger(__name__)

EXPERIMENT = "pipeline_forecasting"
MODEL_NAME = "daily_record_count"
RUN_COLUMNS = ["run_id", "experiment", "model_type", "n_features", "n_train_samples",
               "n_test_samples", "params", "train_r2", "test_r2", "started_at", "artifact_path"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All features of the daily fact (see ``build_features``), computed lazily."""
    return feat.all_features(W.load_gold(spark, tables_dir).fct_daily_aggregates)


# ---- training set ---------------------------------------------------------------------

def split_rows(spark: SparkSession, features: DataFrame, out_dir: str) -> DataFrame | None:
    """Complete training rows with their split flag, written once for every fit.

    Returns None when fewer than the minimum number of rows remain.
    """
    rows = tr.with_split(tr.training_rows(features)).repartition(features.sparkSession.sparkContext.defaultParallelism)
    rows.write.mode("overwrite").parquet(f"{out_dir}/training_set")
    rows = spark.read.parquet(f"{out_dir}/training_set")
    if rows.count() < tr.MIN_TRAINING_ROWS:
        return None
    return rows


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete feature rows with the day's record count as label; empty under ten rows."""
    rows = split_rows(spark, feature_rows(spark, tables_dir), new_run_dir(spark, "training"))
    if rows is None:
        return spark.createDataFrame([], tr.training_rows(feature_rows(spark, tables_dir)).schema)
    return rows.drop("is_test")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeatable 80/20 split flag of every training row."""
    rows = tr.with_split(tr.training_rows(feature_rows(spark, tables_dir)))
    return rows.select("date_key", "source_id", "is_test")


def numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows prepared for scoring: numeric columns with NULL as 0."""
    return scoring.numeric_features(feature_rows(spark, tables_dir))


# ---- fits ------------------------------------------------------------------------------------

def _train_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame | None, str]:
    out = new_run_dir(spark, "training")
    return split_rows(spark, feature_rows(spark, tables_dir), out), out


def train_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the least-squares fit, one row per term."""
    rows, _ = _train_rows(spark, tables_dir)
    if rows is None:
        return spark.createDataFrame([], "term string, coefficient double")
    model = tr.fit(tr.LINEAR, rows.where(~F.col("is_test")))
    return spark.createDataFrame(tr.linear_terms(model), "term string, coefficient double")


def _test_predictions(spark: SparkSession, tables_dir: str, spec: tr.ModelSpec) -> DataFrame:
    rows, _ = _train_rows(spark, tables_dir)
    schema = "date_key date, source_id string, label bigint, prediction double"
    if rows is None:
        return spark.createDataFrame([], schema)
    model = tr.fit(spec, rows.where(~F.col("is_test")))
    return model.transform(rows.where("is_test")).select(
        "date_key", "source_id", "label", F.col("prediction").cast("double"))


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest predictions for the test rows."""
    return _test_predictions(spark, tables_dir, tr.FOREST)


def train_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted predictions for the test rows."""
    return _test_predictions(spark, tables_dir, tr.BOOSTED)


@dataclass
class TrainingRun:
    runs: DataFrame  # one row per fit, as appended to the runs table
    models: dict[str, PipelineModel]


def train_all(spark: SparkSession, features: DataFrame, root: str,
              specs: list[tr.ModelSpec] | None = None, experiment: str = EXPERIMENT) -> TrainingRun:
    """Fit every model on one split; append a run row per fit and save each model.

    A failing fit is recorded with NULL scores and does not stop the others.
    """
    rows = split_rows(spark, features, root)
    schema = ("run_id string, experiment string, model_type string, n_features int, "
              "n_train_samples bigint, n_test_samples bigint, params string, train_r2 double, "
              "test_r2 double, started_at timestamp_ntz, artifact_path string")
    if rows is None:
        return TrainingRun(spark.createDataFrame([], schema), {})
    train, test = rows.where(~F.col("is_test")), rows.where("is_test")
    sizes = rows.groupBy().agg(F.count_if(~F.col("is_test")).alias("n_train"),
                               F.count_if("is_test").alias("n_test")).first()
    def fit_one(spec: tr.ModelSpec):
        run_id = uuid.uuid4().hex
        started = _now()
        path = f"{root}/models/{spec.model_type}_{run_id}"
        model = train_r2 = test_r2 = None
        try:
            model = tr.fit(spec, train)
            model.write().overwrite().save(path)
            train_r2 = model.transform(train).agg(tr.r2(train)).first()[0]
            test_r2 = model.transform(test).agg(tr.r2(test)).first()[0]
        except Exception as exc:  # one failed fit must not stop the others
            log.warning("fit of %s failed: %s", spec.model_type, exc)
            path = None
        record = (run_id, experiment, spec.model_type, len(tr.MODEL_FEATURES),
                  int(sizes["n_train"]), int(sizes["n_test"]), spec.params_json(),
                  train_r2, test_r2, started, path)
        return spec.model_type, model, record

    # The fits are independent Spark jobs; submitting them together lets the
    # scheduler fill cores that one fit's small iterative stages leave idle.
    chosen = specs or tr.DEFAULT_MODELS
    with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
        results = list(pool.map(fit_one, chosen))
    records = [r for _, _, r in results]
    models = {t: m for t, m, _ in results if m is not None}
    runs = spark.createDataFrame(records, schema)
    runs.write.mode("append").parquet(f"{root}/runs")
    return TrainingRun(runs, models)


def train_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily training job: fit all models on one split, record runs, return sizes and R²."""
    run = train_all(spark, feature_rows(spark, tables_dir), new_run_dir(spark, "training"))
    return run.runs.select("model_type", "n_features", "n_train_samples", "n_test_samples",
                           "train_r2", "test_r2")


# ---- runs and registry ----------------------------------------------------------------------

def best_of(runs: DataFrame, experiment: str = EXPERIMENT) -> DataFrame:
    """The experiment's run with the highest test R²; unscored runs rank last."""
    score = F.when(~F.isnan("test_r2"), F.col("test_r2"))
    return (runs.where(F.col("experiment") == experiment)
            .orderBy(score.desc_nulls_last(), F.col("run_id").asc())
            .limit(1)
            .select("run_id", "model_type", "test_r2", "artifact_path"))


def best_run(spark: SparkSession, tables_dir: str, experiment: str = EXPERIMENT) -> DataFrame:
    """The experiment's best tracked run by test R²."""
    return best_of(load_table(spark, tables_dir, "model_runs"), experiment)


class ModelRegistry:
    """Versions of named models: each promotion appends version max + 1."""

    SCHEMA = ("model_name string, version int, run_id string, model_type string, "
              "artifact_path string, test_r2 double, promoted_at timestamp_ntz")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> DataFrame:
        stored = read_if_exists(self.spark, f"{self.root}/versions")
        return self.spark.createDataFrame([], self.SCHEMA) if stored is None else stored

    def promote(self, candidate: DataFrame, model_name: str = MODEL_NAME) -> DataFrame:
        """Publish the candidate run (one row) as the next version of ``model_name``."""
        current = (self.versions().where(F.col("model_name") == model_name)
                   .agg(F.coalesce(F.max("version"), F.lit(0))).first()[0])
        new = candidate.limit(1).select(
            F.lit(model_name).alias("model_name"), F.lit(int(current) + 1).alias("version"),
            "run_id", "model_type", "artifact_path", F.col("test_r2").cast("double"),
            F.lit(_now()).cast("timestamp_ntz").alias("promoted_at"))
        rows = new.collect()
        if rows:
            self.spark.createDataFrame(rows, self.SCHEMA).write.mode("append").parquet(f"{self.root}/versions")
        return self.versions()

    def newest(self, model_name: str = MODEL_NAME) -> tuple[PipelineModel | None, int | None]:
        row = (self.versions().where(F.col("model_name") == model_name)
               .orderBy(F.col("version").desc()).limit(1).collect())
        if not row or row[0]["artifact_path"] is None:
            return None, None
        return PipelineModel.load(row[0]["artifact_path"]), int(row[0]["version"])


def promote_model(spark: SparkSession, tables_dir: str, experiment: str = EXPERIMENT) -> DataFrame:
    """Promote the experiment's best tracked run; returns the registry's versions."""
    registry = ModelRegistry(spark, new_run_dir(spark, "registry"))
    return registry.promote(best_of(load_table(spark, tables_dir, "model_runs"), experiment))


def model_registry_versions(spark: SparkSession, tables_dir: str, experiment: str = EXPERIMENT,
                            registry_root: str | None = None) -> DataFrame:
    """Versions of the registered model after one promotion for each day with runs, newest first.

    Each promotion takes the best run started up to the end of its day (see
    ``best_run``) and is added to the stored registry; earlier versions stay.
    """
    runs = load_table(spark, tables_dir, "model_runs").where(F.col("experiment") == experiment)
    score = F.when(F.isnan("test_r2"), None).otherwise(F.col("test_r2"))
    best = F.struct(score.isNull().alias("none"), (-score).alias("score"), "run_id", "model_type", "test_r2",
                    "artifact_path", "started_at")
    by_day = runs.where(F.col("started_at").isNotNull()).groupBy(F.to_date("started_at").alias("promoted_on")).agg(F.min(best).alias("best"))
    # One row a day, so that one window holds few rows.
    so_far = Window.partitionBy(F.lit(1)).orderBy("promoted_on")
    promoted = (by_day.select("promoted_on", F.min("best").over(so_far).alias("best"),
                              F.row_number().over(so_far).cast("int").alias("version"))
                .select(F.lit(MODEL_NAME).alias("model_name"), "version", "best.run_id", "best.model_type", "best.artifact_path",
                        "best.test_r2", F.col("promoted_on").cast("timestamp_ntz").alias("promoted_at")))
    registry = ModelRegistry(spark, registry_root or new_run_dir(spark, "registry"))
    stored = registry.versions().where(F.col("model_name") == MODEL_NAME)
    promoted.join(stored.select("version"), "version", "left_anti").select(registry.versions().columns) \
        .write.mode("append").parquet(f"{registry.root}/versions")
    return (registry.versions().where(F.col("model_name") == MODEL_NAME).orderBy(F.col("version").desc())
            .select("version", F.to_date("promoted_at").alias("promoted_on"), "run_id", "model_type", "test_r2", "artifact_path"))


# ---- scoring and monitoring ------------------------------------------------------------------

@dataclass
class ScoreResult:
    rows_scored: int
    path: str
    scored: DataFrame


SCORE_KEEP = ["date_key", "source_id", "record_count"]


def score_rows(spark: SparkSession, rows: DataFrame, registry: ModelRegistry, out_root: str,
               model_name: str = MODEL_NAME) -> ScoreResult:
    """Score ``rows`` with the newest promoted model and write them under a run partition."""
    model, version = registry.newest(model_name)
    scored = scoring.predict(rows, model, version, tr.MODEL_FEATURES, SCORE_KEEP)
    run_id = _now().strftime("%Y%m%d_%H%M%S_") + uuid.uuid4().hex[:6]
    obs = Observation("scored")
    scored = scored.withColumn("run_id", F.lit(run_id)).observe(obs, F.count(F.lit(1)).alias("rows"))
    path = f"{out_root}/predictions"
    scored.write.mode("append").partitionBy("run_id").parquet(path)
    n = int(obs.get["rows"])
    written = spark.read.parquet(path).where(F.col("run_id") == run_id).drop("run_id")
    return ScoreResult(n, f"{path}/run_id={run_id}", written)


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and promote the linear model, then score every feature row with it."""
    root = new_run_dir(spark, "scoring")
    features = feature_rows(spark, tables_dir)
    features.write.mode("overwrite").parquet(f"{root}/features")
    features = spark.read.parquet(f"{root}/features")
    run = train_all(spark, features, root, specs=[tr.LINEAR])
    registry = ModelRegistry(spark, f"{root}/registry")
    registry.promote(best_of(run.runs))
    result = score_rows(spark, features, registry, root)
    log.info("scored %d rows into %s", result.rows_scored, result.path)
    return result.scored


def monitor(scored: DataFrame, out_root: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Per model version statistics of distinct scored rows, stored with the run time."""
    stats = scoring.prediction_stats(scored.dropDuplicates(), ["model_version"])
    if out_root:
        (stats.withColumn("monitored_at", F.lit(run_time or _now()).cast("timestamp_ntz"))
         .write.mode("append").parquet(f"{out_root}/model_metrics"))
    return stats


def drift_alerts(scored: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Sources whose prediction mean or spread moved over 10% from 2024 to 2028."""
    year = F.year("date_key")
    return scoring.detect_drift(scored.dropDuplicates(), year == 2024, year == 2028, threshold)


def monitor_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction statistics per model version, stored with drift alerts."""
    root = new_run_dir(spark, "monitoring")
    scored = load_table(spark, tables_dir, "scored_records")
    stats = monitor(scored, root)
    alerts = drift_alerts(scored)
    alerts.write.mode("overwrite").parquet(f"{root}/drift_alerts")
    n = spark.read.parquet(f"{root}/drift_alerts").count()
    if n:
        log.warning("%d drift alerts; see %s/drift_alerts", n, root)
    return spark.read.parquet(f"{root}/model_metrics").drop("monitored_at")


def detect_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift alerts of the scored records."""
    return drift_alerts(load_table(spark, tables_dir, "scored_records"))
