"""REST sources: turning fetched page bodies into records.

A fetch run asks pages 1, 2, ... of one source. Pages are processed in
order up to the first page that holds no records; the run fails as a
whole when any page up to that stop has a non-200 status. Pages beyond
``max_pages`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeline.functions import payload
from lakeline.sources.files import json_elements

DEFAULT_DATA_KEY = "data"
DEFAULT_MAX_PAGES = 10


def rest_settings(sources: DataFrame) -> DataFrame:
    """data_key and max_pages of each source's newest registration."""
    cfg = F.col("config")
    return sources.select(
        "source_id",
        F.coalesce(F.get_json_object(cfg, "$.data_key"), F.lit(DEFAULT_DATA_KEY)).alias("data_key"),
        F.coalesce(F.get_json_object(cfg, "$.max_pages").cast("int"),
                   F.lit(DEFAULT_MAX_PAGES)).alias("max_pages"))


def page_records(body, data_key):
    """Array of record texts held by a page body, or NULL when it holds none.

    A JSON list is the records; an object holds them as a list under ``data_key``.
    Record text is compact JSON in the key order of the body.
    """
    v = payload.parse(body)
    under = F.try_variant_get(v, "$", "map<string,variant>")[data_key]
    listed = (F.when(payload.is_array(v), body)
              .when(payload.is_object(v) & payload.is_array(under), F.from_json(body, "map<string,string>")[data_key]))
    texts, _ = json_elements(listed)
    return F.when(F.size(texts) > 0, texts)


def read_pages(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Pages that a fetch run reads, with its first page and its first page of bad status.

    A run is the pages of one source fetched on one day whose numbers follow each
    other. They are read in order, pages of one number by time and address, up to
    the first one without records; pages past ``max_pages`` are left out.
    """
    p = (pages.join(rest_settings(sources), "source_id", "left")
         .withColumn("data_key", F.coalesce("data_key", F.lit(DEFAULT_DATA_KEY)))
         .where(F.col("page") <= F.coalesce("max_pages", F.lit(DEFAULT_MAX_PAGES)))
         .withColumn("fetch_date", F.to_date("fetched_at"))
         .withColumn("_records", page_records(F.col("body"), F.col("data_key"))))
    in_order = Window.partitionBy("source_id", "fetch_date").orderBy("page", "fetched_at", "request_url")
    p = (p.withColumn("_gap", (F.col("page") > F.lag("page").over(in_order) + 1).cast("int"))
         .withColumn("_run", F.sum(F.coalesce("_gap", F.lit(0))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    run = Window.partitionBy("source_id", "fetch_date", "_run")
    before = run.orderBy("page", "fetched_at", "request_url").rowsBetween(Window.unboundedPreceding, -1)
    p = (p.withColumn("first_page", F.min("page").over(run))
         .withColumn("_ended", F.coalesce(F.max(F.col("_records").isNull()).over(before), F.lit(False)))
         .where(~F.col("_ended")))
    bad = F.when(F.col("status").isNull() | (F.col("status") != 200),
                 F.struct("page", "fetched_at", "request_url", "status"))
    return p.withColumn("_bad", F.min(bad).over(run))


def unwrap_pages(pages: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, failed runs) of fetched REST pages.

    A run with a page of a status other than 200 among those read (see
    ``read_pages``) fails as a whole and yields no record.
    """
    read = read_pages(pages, sources)
    records = (read.where(F.col("_bad").isNull() & F.col("_records").isNotNull())
               .select("source_id", "fetched_at", F.col("page").cast("int"),
                       F.posexplode("_records").alias("position", "record"))
               .select("source_id", "fetched_at", "page", F.col("position").cast("int"), "record"))
    failed = (read.where(F.col("_bad").isNotNull())
              .groupBy("source_id", "fetch_date", F.col("first_page").cast("int").alias("first_page"))
              .agg(F.min("_bad").alias("_bad"))
              .select("source_id", "fetch_date", "first_page", F.col("_bad.page").cast("int").alias("failed_page"),
                      F.col("_bad.status").cast("int").alias("status"), F.col("_bad.fetched_at").alias("failed_at")))
    return records, failed
