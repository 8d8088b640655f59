"""Score feature rows continuously with a fixed model version.

The scored stream goes to a Parquet file sink, whose commit log and the
checkpointed source offsets make each input row appear exactly once across
stops and restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeline.operators import scoring
from lakeline.operators.training import MODEL_FEATURES

DEFAULT_TRIGGER = "15 minutes"
SCORE_KEEP = ["date_key", "source_id", "record_count"]


def feature_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feature rows arriving as Parquet files in ``folder``, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_scoring(rows: DataFrame, model: PipelineModel | None, model_version: int | None,
                  out_path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                  available_now: bool = False) -> StreamingQuery:
    """Start scoring a stream of feature rows into a checkpointed Parquet sink."""
    scored = scoring.predict(rows, model, model_version, MODEL_FEATURES, SCORE_KEEP)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
