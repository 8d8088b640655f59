"""Source registrations and which reader each source type selects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reader chosen by each supported source type; types match exactly.
READERS = {"rest_api": "rest", "sql_database": "jdbc", "s3": "files", "kafka": "stream"}

REGISTRY_COLUMNS = ["source_id", "source_type", "config", "schema_name", "registrations",
                    "first_registered", "registered_at"]


def current_sources(registrations: DataFrame) -> DataFrame:
    """The newest registration of each source, with registration history counts.

    Newest means latest ``registered_at``, ties going to the larger config
    text. One partially aggregated pass: map tasks keep one candidate per
    source before the shuffle.
    """
    newest = F.max_by(F.struct("source_type", "config", "schema_name", "registered_at"),
                      F.struct("registered_at", "config"))
    return (registrations.groupBy("source_id")
            .agg(newest.alias("n"), F.count(F.lit(1)).alias("registrations"),
                 F.min("registered_at").alias("first_registered"))
            .select("source_id", "n.source_type", "n.config", "n.schema_name",
                    F.col("registrations").cast("long"), "first_registered", "n.registered_at"))


def merge_registrations(stored_log: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Registration log after applying ``incoming``; applying it twice changes nothing.

    Each incoming row is identified by its content and its occurrence among
    identical rows of the batch, so exact repeats within a batch still count
    while a re-sent batch adds nothing. Identical rows are counted with a
    partial aggregation and their occurrence numbers generated, so a heavily
    repeated registration never gathers in one task.
    """
    cols = ["source_id", "source_type", "config", "schema_name", "registered_at"]
    counted = incoming.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    tagged = counted.select(*cols, F.md5(F.to_json(F.struct(*cols))).alias("_row"),
                            F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_occ"))
    if stored_log is None:
        return tagged
    new = tagged.join(stored_log.select("_row", "_occ"), ["_row", "_occ"], "left_anti")
    return stored_log.unionByName(new)


def resolve_readers(sources: DataFrame) -> DataFrame:
    """Reader per source, or NULL and unsupported for any other type."""
    mapping = F.create_map(*[x for k, v in READERS.items() for x in (F.lit(k), F.lit(v))])
    reader = mapping[F.col("source_type")]
    fmt = F.when(F.col("source_type") == "s3",
                 F.coalesce(F.get_json_object("config", "$.format"), F.lit("json")))
    return sources.select("source_id", "source_type", reader.alias("reader"),
                          reader.isNotNull().alias("supported"), fmt.alias("format"))
