"""Nested JSON Schemas compiled to Spark column expressions.

``faults`` turns a schema into a column that lists what is wrong with a parsed document, each fault with
the place where it stands. Nested objects and arrays are followed by expressions on the VARIANT, so a
document is parsed once and no Python runs for a row.

Besides the keywords for single values (see ``lakeline.operators.validation``) these work at every level:
``properties``, ``required``, ``additionalProperties`` (a flag or a schema), ``items``, ``minItems``, ``maxItems``,
``anyOf``, ``allOf``, ``oneOf``, ``not``, ``true`` and ``false`` as schemas, and ``$ref`` to a part of the same schema.
A definition that contains itself has no finite expression and is refused, as are other keywords.
"""

from __future__ import annotations

from functools import reduce
from types import SimpleNamespace

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeline.functions import payload
from lakeline.operators.validation import DEFAULT_SCHEMAS, SchemaError, check_keywords, value_fails

NESTED = {"properties", "required", "additionalProperties", "items", "minItems", "maxItems", "anyOf", "allOf", "oneOf", "not"}
NOTES = {"$schema", "$id", "$defs", "definitions"}


def response_schema(record: dict, data_key: str = "data") -> dict:
    """A response that is a list of ``record`` documents, or an object that holds such a list under ``data_key``."""
    records = {"type": "array", "items": {"$ref": "#/definitions/record"}}
    return {"definitions": {"record": record},
            "anyOf": [records, {"type": "object", "required": [data_key], "properties": {data_key: records}}]}


EVENT_RESPONSE = response_schema(DEFAULT_SCHEMAS["event_v1"])


def referenced(root: dict, ref: str) -> dict | bool:
    """The part of ``root`` that a reference such as ``#/definitions/record`` names."""
    if not ref.startswith("#"):
        raise SchemaError(f"only references within the schema can be followed, not {ref!r}")
    part = root
    for key in ref[1:].split("/")[1:]:
        key = key.replace("~1", "/").replace("~0", "~")
        try:
            part = part[int(key)] if isinstance(part, list) else part[key]
        except (KeyError, IndexError, ValueError, TypeError):
            raise SchemaError(f"the schema has no part {ref!r}") from None
    return part


def none() -> Column:
    return F.array().cast("array<string>")


def fault(broken: Column, text: str) -> Column:
    """``text`` as the only fault where ``broken`` is true."""
    return F.when(F.coalesce(broken, F.lit(False)), F.array(F.lit(text))).otherwise(none())


def faults(v: Column, schema: dict | bool, place: str = "$", root: dict | None = None, inside: tuple[str, ...] = ()) -> Column:
    """What is wrong with document ``v`` (a VARIANT) under ``schema``: distinct texts, none where it is valid.

    ``root`` is the schema that references start from, and ``inside`` the references being followed.
    """
    root = schema if root is None else root
    if isinstance(schema, bool):
        return none() if schema else F.array(F.lit(f"{place} is not allowed"))
    if not isinstance(schema, dict):
        raise SchemaError("a schema must be a JSON object, true or false")

    def below(column: Column, part: dict | bool, at: str = place) -> Column:
        return faults(column, part, at, root, inside)

    def ok(found: Column) -> Column:
        return F.size(found) == 0

    found = []
    if "$ref" in schema:
        ref = schema["$ref"]
        if ref in inside:
            raise SchemaError(f"{ref!r} contains itself")
        found.append(faults(v, referenced(root, ref), place, root, (*inside, ref)))
    single = {k: x for k, x in schema.items() if k not in NESTED | NOTES | {"$ref"}}
    check_keywords(single)
    if single:
        value = SimpleNamespace(kind=payload.kind(v), num=F.try_variant_get(v, "$", "double"), text=F.try_variant_get(v, "$", "string"), json=F.to_json(v))
        found += [fault(value_fails(value, {k: x}), f"{place} breaks {k} {x}") for k, x in single.items()]

    is_object, is_array = payload.is_object(v), payload.is_array(v)
    properties = schema.get("properties", {})
    for name in schema.get("required", []):
        found.append(fault(is_object & payload.field(v, name).isNull(), f"{place}.{name} is missing"))
    for name, part in properties.items():
        field = payload.field(v, name)
        found.append(F.when(is_object & field.isNotNull(), below(field, part, f"{place}.{name}")).otherwise(none()))
    if schema.get("additionalProperties", True) is not True:
        others = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
        if properties:
            others = F.filter(others, lambda e: ~e["key"].isin(*properties))
        more = F.flatten(F.transform(others, lambda e: below(e["value"], schema["additionalProperties"], f"{place}.*")))
        found.append(F.when(is_object, more).otherwise(none()))
    if schema.keys() & {"items", "minItems", "maxItems"}:
        elements = F.try_variant_get(v, "$", "array<variant>")
        if "items" in schema:
            found.append(F.when(is_array, F.flatten(F.transform(elements, lambda e: below(e, schema["items"], f"{place}[]")))).otherwise(none()))
        if "minItems" in schema:
            found.append(fault(is_array & (F.size(elements) < schema["minItems"]), f"{place} has under {schema['minItems']} items"))
        if "maxItems" in schema:
            found.append(fault(is_array & (F.size(elements) > schema["maxItems"]), f"{place} has over {schema['maxItems']} items"))
    found += [below(v, part) for part in schema.get("allOf", [])]
    if "anyOf" in schema:
        ways = [below(v, part) for part in schema["anyOf"]]
        found.append(F.when(reduce(Column.__or__, map(ok, ways)), none()).otherwise(F.concat(*ways)))
    if "oneOf" in schema:
        fitting = reduce(Column.__add__, [ok(below(v, part)).cast("int") for part in schema["oneOf"]])
        found.append(fault(fitting != 1, f"{place} does not fit exactly one of its forms"))
    if "not" in schema:
        found.append(fault(ok(below(v, schema["not"])), f"{place} has a form that is not allowed"))
    return F.array_distinct(F.concat(*found)) if found else none()
