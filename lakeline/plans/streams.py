"""Streaming jobs over the tables folder, run until the available input is done."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeline.operators import training as tr
from lakeline.plans import ml
from lakeline.plans.lake import Lake
from lakeline.session import new_run_dir
from lakeline.tables import load_table, table_path
from lakeline.streaming import files as stream_file_ops
from lakeline.streaming import ingest as stream_ingest_ops
from lakeline.streaming import score as stream_score_ops


def stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the message topic table as a stream; return the final bronze rows."""
    out = root or new_run_dir(spark, "stream_ingest")
    # As a pattern, the path may be one file or a folder of files.
    table = table_path(tables_dir, "kafka_messages")
    messages = stream_ingest_ops.message_file_stream(spark, f"{table[:-1]}[{table[-1]}]")
    q = stream_ingest_ops.start_topic_ingest(messages, f"{out}/bronze", f"{out}/dead_letters",
                                             f"{out}/checkpoint", available_now=True)
    q.awaitTermination()
    return stream_ingest_ops.read_bronze(spark, f"{out}/bronze")


def stream_files(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Land the table of bucket objects as a stream of arriving files; return each object's record counts."""
    out = root or new_run_dir(spark, "stream_files")
    table = table_path(tables_dir, "object_files")
    arriving = stream_file_ops.object_stream(spark, f"{table[:-1]}[{table[-1]}]", files_per_batch)
    q = stream_file_ops.start_file_ingest(arriving, load_table(spark, tables_dir, "source_registry"), Lake(f"{out}/lake"),
                                          f"{out}/checkpoint", available_now=True)
    q.awaitTermination()
    return stream_file_ops.landed_objects(spark, Lake(f"{out}/lake"))


def stream_score(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Score feature rows as a stream with the newest promoted model version."""
    out = root or new_run_dir(spark, "stream_score")
    features = ml.feature_rows(spark, tables_dir)
    features.write.mode("overwrite").parquet(f"{out}/incoming")
    landed = spark.read.parquet(f"{out}/incoming")
    run = ml.train_all(spark, landed, out, specs=[tr.LINEAR])
    registry = ml.ModelRegistry(spark, f"{out}/registry")
    registry.promote(ml.best_of(run.runs))
    model, version = registry.newest()
    rows = stream_score_ops.feature_stream(spark, f"{out}/incoming", landed.schema)
    q = stream_score_ops.start_scoring(rows, model, version, f"{out}/scored", f"{out}/checkpoint",
                                       available_now=True)
    q.awaitTermination()
    return spark.read.parquet(f"{out}/scored")
