"""Land bucket objects continuously as they arrive, each exactly once.

The stream's checkpoint remembers which files it has seen, not a time, so objects that share a moment or
arrive with an old one are read like any other. Each micro-batch is a run of the lake under the name
of its epoch: when Spark repeats the last epoch after a stop, the ledger shows whether it was done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeline.functions.payload import accept_repeated_keys
from lakeline.operators.validation import SchemaRegistry
from lakeline.plans.ingestion import feeds, land_run, landable_files, object_counts, run_sources, with_feeds
from lakeline.plans.lake import Lake, utc_now
from lakeline.session import checkpoint_root
from lakeline.sources import files
from lakeline.streaming.ingest import DEFAULT_TRIGGER
from lakeline.tables import SCHEMAS, read_if_exists

COUNTS = "source_id string, path string, modified_at timestamp_ntz, accepted bigint, rejected bigint"


def object_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving objects (path, content, modified_at, size), landed as Parquet files in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS["object_files"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def land_objects(batch: DataFrame, epoch: int, registrations: DataFrame, lake: Lake, registry: SchemaRegistry | None = None) -> None:
    """Land the records of one micro-batch of objects, then write down the counts of each object."""
    run_id = f"epoch_{epoch:09d}"
    sources = with_feeds(run_sources(registrations, lake).where("source_type = 's3'"), files.place())
    matched = files.object_scan(batch, feeds(sources))
    done = land_run(lake, "stream_files", run_id, utc_now(), sources, landable_files(matched), registry)
    object_counts(matched, done, lake).write.mode("overwrite").parquet(f"{lake.root}/objects/{run_id}")


def landed_objects(spark: SparkSession, lake: Lake) -> DataFrame:
    """Accepted and rejected records of every object that the stream has read."""
    found = read_if_exists(spark, f"{lake.root}/objects/*", COUNTS)
    return spark.createDataFrame([], COUNTS) if found is None else found


def start_file_ingest(objects: DataFrame, registrations: DataFrame, lake: Lake, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                      available_now: bool = False, registry: SchemaRegistry | None = None) -> StreamingQuery:
    """Start landing a stream of objects for the file sources among ``registrations``."""
    accept_repeated_keys(objects.sparkSession)
    checkpoint_root(objects.sparkSession)
    writer = (objects.writeStream.foreachBatch(lambda batch, epoch: land_objects(batch, epoch, registrations, lake, registry))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()
