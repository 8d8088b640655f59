"""Land a message topic continuously as micro-batches.

Each micro-batch is decoded, validated and written to bronze and dead
letters from inside ``foreachBatch``. Both writes replace the partitions of
their own epoch, so a batch that is run again after a failure (Spark replays
the last uncommitted epoch on restart) overwrites what it wrote before;
offsets live in the query's checkpoint. Together this gives exactly-once
bronze content across stops and restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeline.functions.payload import accept_repeated_keys
from lakeline.operators import deadletter as dlq
from lakeline.operators import ingest as ops
from lakeline.operators.validation import SchemaRegistry, default_registry
from lakeline.sources.kafka import decode_messages
from lakeline.tables import SCHEMAS, read_if_exists

DEFAULT_TRIGGER = "15 minutes"
STREAM_BRONZE_COLUMNS = ["data", "source_id", "ingested_at", "partition", "offset", "metadata"]


def land_batch(batch: DataFrame, epoch_id: int, bronze_path: str, dead_letter_path: str,
               schema_name: str = "event_v1", registry: SchemaRegistry | None = None) -> None:
    """Validate one micro-batch of messages and write bronze and dead letters."""
    reg = registry or default_registry()
    decoded = reg.with_failing_keys(decode_messages(batch), "text", F.lit(schema_name))
    checked = (decoded.withColumn("failed_keys", F.when(F.col("text").isNull(), F.array(F.lit("$")))
                                  .otherwise(F.col("failed_keys")))
               .withColumn("is_valid", F.size("failed_keys") == 0)
               .withColumn("batch_id", F.lit(f"epoch_{epoch_id}")))
    checked.persist()
    try:
        (checked.where("is_valid")
         .select(F.col("text").alias("data"), F.col("topic").alias("source_id"),
                 F.col("timestamp").cast("timestamp_ntz").alias("ingested_at"),
                 "partition", "offset", "metadata", "batch_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(bronze_path))
        failed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rejected = checked.where(~F.col("is_valid")).select(
            F.coalesce(F.col("text"), F.hex("value")).alias("data"),
            F.col("topic").alias("source_id"),
            F.col("timestamp").cast("timestamp_ntz").alias("ingested_at"),
            "metadata", "batch_id",
            F.when(F.col("text").isNull(), F.lit("value is not UTF-8 text"))
            .otherwise(ops.error_text(F.col("failed_keys"))).alias("_error"))
        (dlq.to_dead_letters(rejected, F.col("_error"), failed_at)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(dead_letter_path))
    finally:
        checked.unpersist()


def start_topic_ingest(messages: DataFrame, bronze_path: str, dead_letter_path: str,
                       checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                       available_now: bool = False, schema_name: str = "event_v1",
                       registry: SchemaRegistry | None = None) -> StreamingQuery:
    """Start landing a streaming DataFrame shaped like a Kafka source."""
    accept_repeated_keys(messages.sparkSession)
    writer = (messages.writeStream
              .foreachBatch(lambda df, epoch: land_batch(df, epoch, bronze_path, dead_letter_path,
                                                         schema_name, registry))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def message_file_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files in ``folder``, read as a stream."""
    reader = spark.readStream.schema(SCHEMAS["kafka_messages"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze rows landed by a topic stream; none where no message was accepted yet."""
    schema = ("data string, source_id string, ingested_at timestamp_ntz, partition int, offset bigint, "
              "metadata map<string,string>")
    landed = read_if_exists(spark, bronze_path, schema)
    landed = spark.createDataFrame([], schema) if landed is None else landed
    return landed.select(*STREAM_BRONZE_COLUMNS[:-1])
