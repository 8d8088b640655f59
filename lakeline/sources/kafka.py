"""Message-topic sources: decoding values and reading topics as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions import payload


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """UTF-8 text of each value, whether it is JSON, and offset/partition metadata.

    Works on any DataFrame shaped like Spark's Kafka source (binary
    ``value``, ``topic``, ``partition``, ``offset``), batch or streaming.
    ``keep`` names extra columns to carry.
    """
    raw = F.col("value").cast("string")
    text = F.when(F.col("value").isNotNull() & F.is_valid_utf8(raw), raw)
    meta = F.create_map(F.lit("offset"), F.col("offset").cast("string"),
                        F.lit("partition"), F.col("partition").cast("string"))
    return messages.select(*keep, "topic", "partition", "offset", text.alias("text"),
                           payload.parse(text).isNotNull().alias("is_json"),
                           meta.alias("metadata"), "timestamp", "value")


def kafka_stream(spark: SparkSession, config: dict, cursor_offsets: str | None = None) -> DataFrame:
    """Streaming DataFrame of a Kafka topic described by a source config.

    Needs the Kafka connector on the cluster's classpath. Offsets live in
    the streaming checkpoint, so the source's group id only names it.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", config["bootstrap_servers"])
              .option("subscribe", config["topic"])
              .option("startingOffsets", cursor_offsets or config.get("auto_offset_reset", "earliest")))
    if config.get("group_id"):
        reader = reader.option("kafka.group.id", config["group_id"])
    return reader.load()
