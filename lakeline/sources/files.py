"""Landed objects of file sources: matching, JSON documents and CSV files.

Objects arrive as rows of (path, content, modified_at, size). Matching an
object to its source is an equi-join on bucket and prefix: each object tries
the few prefix lengths that the sources of its bucket use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.functions import payload

BUCKET_OF_PATH = r"^s3://([^/]+)/"
CSV_FIELDS = ["id", "source_name", "updated_at", "amount", "status"]


def file_sources(sources: DataFrame) -> DataFrame:
    """s3 sources with bucket, prefix (default '') and format (default 'json')."""
    cfg = F.col("config")
    return (sources.where(F.col("source_type") == "s3")
            .select("source_id",
                    F.get_json_object(cfg, "$.bucket").alias("bucket"),
                    F.coalesce(F.get_json_object(cfg, "$.prefix"), F.lit("")).alias("prefix"),
                    F.coalesce(F.get_json_object(cfg, "$.format"), F.lit("json")).alias("format"))
            .where(F.col("bucket").isNotNull()))


def place() -> Column:
    """The bucket, prefix and format that a source reads; null without a bucket."""
    found = {name: F.get_json_object("config", f"$.{name}") for name in ("bucket", "prefix", "format")}
    return F.when(found["bucket"].isNotNull(), F.to_json(F.struct(
        found["bucket"].alias("bucket"), F.coalesce(found["prefix"], F.lit("")).alias("prefix"), F.coalesce(found["format"], F.lit("json")).alias("format"))))


def object_scan(objects: DataFrame, sources: DataFrame) -> DataFrame:
    """(source_id, path) for objects under a source's bucket and prefix ending in '.format'.

    Names are compared case-sensitively; ``.jsonl`` or ``.json.gz`` do not
    end in ``.json``. Folders starting with '_' are listed like any other.
    """
    fs = file_sources(sources)
    lengths = fs.groupBy("bucket").agg(F.collect_set(F.length("prefix")).alias("_lengths"))
    tried = (objects.withColumn("bucket", F.regexp_extract("path", BUCKET_OF_PATH, 1)).join(lengths, "bucket")
             .withColumn("_length", F.explode("_lengths"))
             .withColumn("prefix", F.substring(object_key(F.col("path")), F.lit(1), F.col("_length")))
             .where(F.length("prefix") == F.col("_length")))
    joined = tried.join(fs, ["bucket", "prefix"])
    return joined.where(F.col("path").endswith(F.concat(F.lit("."), F.col("format")))).select("source_id", "path", "modified_at", "size",
                                     "content", "format")


def object_key(path: Column) -> Column:
    """Object path without its 's3://bucket/' head."""
    return F.regexp_replace(path, BUCKET_OF_PATH, "")


def json_elements(text: Column) -> tuple[Column, Column]:
    """(array of element texts, malformed flag) of one whole JSON document.

    An array gives its elements, any other document itself. Element text is
    compact JSON with the key order of the source document.
    """
    v = payload.parse(text)
    valid = v.isNotNull()
    is_arr = payload.is_array(v)
    wrapped = F.when(is_arr, text).otherwise(F.concat(F.lit("["), text, F.lit("]")))
    raw_texts = F.from_json(wrapped, "array<string>")
    variants = F.when(is_arr, F.try_variant_get(v, "$", "array<variant>")).otherwise(F.array(v))
    # from_json yields a string element without its quotes; take those from the variant.
    texts = F.transform(
        F.arrays_zip(raw_texts.alias("t"), variants.alias("v")),
        lambda e: F.when(payload.kind(e["v"]) == "STRING", F.to_json(e["v"]))
        .when(payload.kind(e["v"]) == "VOID", F.lit("null")).otherwise(e["t"]))
    return F.when(valid, texts), ~valid


def json_scan(objects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each ``.json`` object; invalid JSON is one malformed row.

    An empty array yields no row. ``keep`` names extra object columns to carry.
    """
    docs = objects.where(F.col("path").endswith(".json"))
    texts, malformed = json_elements(F.col("content"))
    staged = docs.select(*keep, "path", texts.alias("_els"), malformed.alias("malformed"))
    exploded = staged.select(
        *keep, "path", "malformed",
        F.posexplode(F.when(F.col("malformed"), F.array(F.lit(None).cast("string")))
                     .otherwise(F.col("_els"))).alias("position", "record"))
    return exploded.select(*keep, "path", F.col("position").cast("int").alias("position"),
                           "record", "malformed", object_key(F.col("path")).alias("metadata_key"))


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line, or NULL where text stands outside a field's quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'), F.lit(1))
    covered = F.aggregate(found, F.lit(0), lambda n, f: n + F.length(f) + 1)
    values = F.transform(found, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(covered == F.length(line) + 1, values)


def csv_scan(objects: DataFrame, fields: list[str] = CSV_FIELDS,
             keep: tuple[str, ...] = (), with_record: bool = False) -> DataFrame:
    """One row per non-empty line after the header of each ``.csv`` object.

    The first line names the fields of its own file; ``fields`` picks those to
    return, NULL where a file has none of that name. Fields are parsed with
    double-quote quoting and doubled quotes as escapes and stay strings; empty
    fields are ''. A line with fewer or more fields than its header is ragged:
    malformed, NULL values, its text kept in ``raw_line``. ``with_record`` adds the
    whole line as JSON object text.
    """
    files = objects.where(F.col("path").endswith(".csv")).withColumn("_lines", F.split("content", "\n"))
    header = F.transform(csv_fields(F.rtrim(F.get("_lines", F.lit(0)), F.lit("\r"))), lambda f: F.trim(f))
    lines = files.select(*keep, "path", header.alias("_header"), F.posexplode("_lines").alias("line_no", "line"))
    rows = lines.where((F.col("line_no") > 0) & (F.col("line") != "")).withColumn("_values", csv_fields(F.col("line")))
    fits = (F.size("_values") == F.size("_header")) & (F.size(F.array_distinct("_header")) == F.size("_header"))
    ragged = ~F.coalesce(fits, F.lit(False))
    record = [F.when(~ragged, F.to_json(F.map_from_arrays("_header", "_values"))).alias("record")] if with_record else []
    return rows.select(
        *keep, "path", F.col("line_no").cast("int"),
        *[F.when(~ragged, F.get("_values", F.array_position("_header", f).cast("int") - 1)).alias(f) for f in fields],
        ragged.alias("malformed"), F.when(ragged, F.col("line")).alias("raw_line"), *record)


def incremental_objects(matched: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Objects modified strictly after their source's cursor; all when it has none."""
    wm = watermarks.select("source_id", "last_processed")
    return (matched.join(wm, "source_id", "left")
            .where(F.col("last_processed").isNull() | (F.col("modified_at") > F.col("last_processed")))
            .select("source_id", "path", "modified_at"))
