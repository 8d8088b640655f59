"""Reading fields out of JSON payload text.

Payloads stay as text in storage (text can hold a malformed payload) and
are parsed once per query into a VARIANT.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def accept_repeated_keys(session: SparkSession | None) -> None:
    """Let the session parse objects that repeat a key. Streams need this before they start, as they copy settings."""
    if session is not None and session.conf.get(REPEATED_KEYS) != "true":
        session.conf.set(REPEATED_KEYS, "true")


def parse(text: str | Column) -> Column:
    """VARIANT of a JSON document, NULL when the text is not valid JSON.

    The variant parser stops after the first complete document. Text with
    anything after that is found by parsing it as the only element of an array
    and as the value of an object: only one whole document fits both. Of a key that an
    object repeats, the last value counts; Spark decides this by a setting of the session.
    """
    accept_repeated_keys(SparkSession.getActiveSession())
    t = _col(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(t))


def kind(v: Column) -> Column:
    """Variant type name: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>; NULL for SQL NULL."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object; False for anything else or NULL."""
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    """True when the variant holds a JSON array; False for anything else or NULL."""
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def path(key: str) -> str:
    """Variant path of a top-level key."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(v: Column, key: str) -> Column:
    """The key's value as a VARIANT; SQL NULL when missing, VOID for JSON null."""
    return F.try_variant_get(v, path(key), "variant")


def field_text(v: Column, key: str) -> Column:
    """The key's value as text; NULL when missing, JSON null or not an object.

    ``v`` is named once, so that a payload parsed in place is parsed once.
    """
    return F.try_variant_get(v, path(key), "string")


def field_timestamp(v: Column, key: str) -> Column:
    """The key's value parsed as an ISO timestamp; NULL when unparseable."""
    return field_text(v, key).try_cast("timestamp_ntz")


def json_text_field(text: str | Column, key: str) -> Column:
    """A top-level field of JSON text as text, for small config documents."""
    return F.get_json_object(_col(text), f"$.{key}")
