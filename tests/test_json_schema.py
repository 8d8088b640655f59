"""Nested schemas against a plain-Python check, on random documents made up for the test."""

import json
import random

import pytest
from pyspark.sql import functions as F

from lakeline.functions import payload
from lakeline.operators import json_schema
from lakeline.operators.validation import SchemaError
from lakeline.plans import ingestion

NAMES = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None)}


def fits(doc, schema, root):
    """A direct reading of the keywords that the random schemas use."""
    if isinstance(schema, bool):
        return schema
    number = isinstance(doc, (int, float)) and not isinstance(doc, bool)
    kind = {"number": number, "integer": number and float(doc).is_integer() if number else False}
    types = schema.get("type", [])
    checks = [fits(doc, json_schema.referenced(root, schema["$ref"]), root)] if "$ref" in schema else []
    if types:
        checks.append(any(kind.get(t, isinstance(doc, NAMES.get(t, ()))) for t in ([types] if isinstance(types, str) else types)))
    if "enum" in schema:
        checks.append(any(doc == x and type(doc) is type(x) for x in schema["enum"]))
    if number and "minimum" in schema:
        checks.append(doc >= schema["minimum"])
    if isinstance(doc, dict):
        properties = schema.get("properties", {})
        checks += [name in doc for name in schema.get("required", [])]
        checks += [fits(doc[k], part, root) for k, part in properties.items() if k in doc]
        checks += [fits(x, schema.get("additionalProperties", True), root) for k, x in doc.items() if k not in properties]
    if isinstance(doc, list):
        checks += [fits(x, schema.get("items", True), root) for x in doc]
        checks.append(schema.get("minItems", 0) <= len(doc) <= schema.get("maxItems", 99))
    checks += [fits(doc, part, root) for part in schema.get("allOf", [])]
    if "anyOf" in schema:
        checks.append(any(fits(doc, part, root) for part in schema["anyOf"]))
    if "oneOf" in schema:
        checks.append(sum(fits(doc, part, root) for part in schema["oneOf"]) == 1)
    if "not" in schema:
        checks.append(not fits(doc, schema["not"], root))
    return all(checks)


def random_schema(rng, depth):
    part = lambda: random_schema(rng, depth - 1)
    some = [lambda: {"type": rng.choice(["string", "integer", "number", "null", "boolean", ["string", "integer"]])},
            lambda: {"enum": ["x", 1]}, lambda: {"minimum": 1}]
    if depth:
        some += [lambda: {"type": "object", "required": rng.sample("abc", rng.choice([0, 1])), "properties": {k: part() for k in "ab"}},
                 lambda: {"properties": {"a": part()}, "additionalProperties": rng.choice([False, part()])},
                 lambda: {"type": "array", "items": part()}, lambda: {"items": part(), "minItems": 1, "maxItems": 2},
                 lambda: {rng.choice(["anyOf", "allOf", "oneOf"]): [part(), part()]}, lambda: {"not": part()}, lambda: {"$ref": "#/definitions/leaf"}] * 2
    return rng.choice(some)()


def random_document(rng, depth):
    if depth and rng.random() < 0.7:
        if rng.random() < 0.5:
            return [random_document(rng, depth - 1) for _ in range(rng.choice([0, 1, 2, 3]))]
        return {k: random_document(rng, depth - 1) for k in rng.sample("abcd", rng.choice([0, 1, 2]))}
    return rng.choice(["x", "", 1, 0, 2.5, 3.0, True, None, [], {}])


def test_random_documents_match_plain_check(spark):
    rng = random.Random(5)
    docs = [random_document(rng, 3) for _ in range(400)]
    df = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(docs)], "i int, t string").select("i", payload.parse("t").alias("v")).cache()
    seen = set()
    for _ in range(25):
        schema = {**random_schema(rng, 2), "definitions": {"leaf": {"type": ["string", "array"]}}}
        got = {r.i: r.f for r in df.select("i", json_schema.faults(F.col("v"), schema).alias("f")).collect()}
        expected = [fits(d, schema, schema) for d in docs]
        assert [not got[i] for i in range(len(docs))] == expected, schema
        seen |= set(expected)
    assert seen == {True, False}


def test_responses_name_their_faults(spark, tmp_path):
    good = '{"updated_at": "t", "id": 1, "source_name": "s"}'
    bodies = {f"[{good}]": None, f' {{ "more": 1, "data" : [{good}, {good}] }} ': None, "[]": None, '{"data": []}': None,
              f'[{good}, {{"id": 1.5, "source_name": "s", "updated_at": "t"}}]': "$[].id", '{"items": []}': "$.data is missing", "{": "not valid JSON",
              '{"data": 5, "data": []}': None, '{"data": [], "data": 5}': "$.data", '"x"': "$ breaks type", f"[{good}, null]": "$[]"}
    rows = [("s", str(i), i, 200, b) for i, b in enumerate(bodies)] + [("s", "none", 99, 200, None), ("s", "busy", 100, 503, "[]")]
    (spark.createDataFrame(rows, "source_id string, request_url string, page int, status int, body string")
     .withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/rest_pages.parquet"))
    got = {r.page: r for r in ingestion.validate_responses(spark, str(tmp_path)).collect()}
    assert len(got) == len(bodies) + 1 and not got[99].is_valid and got[99].error
    for i, (body, part) in enumerate(bodies.items()):
        assert got[i].is_valid == (part is None) and (got[i].error is None if part is None else part in got[i].error), body


def test_schemas_without_an_expression_are_refused(spark):
    for schema in ({"properties": {"next": {"$ref": "#"}}}, {"$ref": "#/definitions/none"}, {"$ref": "other.json"}, {"items": {"patternProperties": {}}}, 5):
        with pytest.raises(SchemaError):
            json_schema.faults(F.lit(None).cast("variant"), schema)
