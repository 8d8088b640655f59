"""JSON Schema validation compiled to Spark column expressions.

A schema is compiled once into a Column that yields the sorted, distinct
names of the top-level properties that fail it ('$' when the payload is not
a JSON object). Validation therefore runs inside whole-stage code
generation over a VARIANT, with no Python per row.

Supported keywords: root ``type: object``, ``required``, ``properties``,
``additionalProperties: false``, and per property ``type`` (string, number,
integer, boolean, null, object, array, or a list of these), ``enum``,
``const``, ``minimum``, ``maximum``, ``exclusiveMinimum``,
``exclusiveMaximum``, ``multipleOf``, ``minLength``, ``maxLength`` and
``pattern`` (Java regular expressions). Other keywords are rejected when the
schema is registered. Integer means a number without a fraction, so 1.0
counts; quoted numbers are strings; JSON null only passes type ``null``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.functions import payload

ROOT = "$"
_PROPERTY_KEYWORDS = {"type", "enum", "const", "minimum", "maximum", "exclusiveMinimum",
                      "exclusiveMaximum", "multipleOf", "minLength", "maxLength", "pattern",
                      "description", "title", "format"}
_ROOT_KEYWORDS = {"type", "required", "properties", "additionalProperties", "$schema", "$id",
                  "title", "description"}
_INT_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


class SchemaError(ValueError):
    """A schema uses a keyword or value the compiler does not support."""


def _kind_checks(kind: Column, number_value: Column) -> dict[str, Column]:
    number = kind.isin(*_INT_KINDS, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    return {
        "string": kind == "STRING",
        "number": number,
        "integer": number & (number_value == F.floor(number_value)),
        "boolean": kind == "BOOLEAN",
        "null": kind == "VOID",
        "object": kind.startswith("OBJECT"),
        "array": kind.startswith("ARRAY"),
    }


class _Probe:
    """Columns holding one property's variant type, numeric, text and JSON values."""

    def __init__(self, prefix: str):
        self.kind = F.col(f"{prefix}_kind")
        self.num = F.col(f"{prefix}_num")
        self.text = F.col(f"{prefix}_text")
        self.json = F.col(f"{prefix}_json")

    @staticmethod
    def columns(v: Column, prefix: str) -> list[Column]:
        return [payload.kind(v).alias(f"{prefix}_kind"),
                F.try_variant_get(v, "$", "double").alias(f"{prefix}_num"),
                F.try_variant_get(v, "$", "string").alias(f"{prefix}_text"),
                F.to_json(v).alias(f"{prefix}_json")]


def check_keywords(spec: dict) -> None:
    unknown = set(spec) - _PROPERTY_KEYWORDS
    if unknown:
        raise SchemaError(f"unsupported keywords {sorted(unknown)}")
    if "type" in spec:
        types = spec["type"] if isinstance(spec["type"], list) else [spec["type"]]
        bad = [t for t in types if t not in ("string", "number", "integer", "boolean", "null",
                                             "object", "array")]
        if bad:
            raise SchemaError(f"unknown types {bad}")


def value_fails(p: _Probe, spec: dict) -> Column:
    """True when a present property value breaks ``spec``."""
    kinds = _kind_checks(p.kind, p.num)
    fails = []
    if "type" in spec:
        types = spec["type"] if isinstance(spec["type"], list) else [spec["type"]]
        fails.append(~reduce(lambda a, b: a | b, [kinds[t] for t in types]))
    is_num = kinds["number"]
    for key, op in (("minimum", lambda x, b: x < b), ("maximum", lambda x, b: x > b),
                    ("exclusiveMinimum", lambda x, b: x <= b),
                    ("exclusiveMaximum", lambda x, b: x >= b)):
        if key in spec:
            fails.append(is_num & op(p.num, F.lit(float(spec[key]))))
    if "multipleOf" in spec:
        m = float(spec["multipleOf"])
        fails.append(is_num & (F.abs(p.num / m - F.round(p.num / m)) > 1e-9))
    is_text = kinds["string"]
    if "minLength" in spec:
        fails.append(is_text & (F.char_length(p.text) < int(spec["minLength"])))
    if "maxLength" in spec:
        fails.append(is_text & (F.char_length(p.text) > int(spec["maxLength"])))
    if "pattern" in spec:
        fails.append(is_text & ~p.text.rlike(spec["pattern"]))
    if "enum" in spec:
        allowed = [json.dumps(x, separators=(",", ":"), ensure_ascii=False) for x in spec["enum"]]
        fails.append(~p.json.isin(*allowed))
    if "const" in spec:
        fails.append(p.json != F.lit(json.dumps(spec["const"], separators=(",", ":"),
                                                ensure_ascii=False)))
    if not fails:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, fails), F.lit(False))


@dataclass(frozen=True)
class CompiledSchema:
    """A schema reduced to the properties it checks."""

    properties: dict
    required: tuple
    additional: bool

    def names(self) -> list[str]:
        return sorted(set(self.properties) | set(self.required))

    def failing_keys(self, v: Column, probes: dict[str, _Probe], is_obj: Column) -> Column:
        labels = []
        for name in self.names():
            p = probes[name]
            present = p.kind.isNotNull()
            cond = F.lit(False)
            if name in self.required:
                cond = cond | ~present
            if name in self.properties:
                cond = cond | (present & value_fails(p, self.properties[name]))
            labels.append(F.when(cond, F.lit(name)))
        arr = F.array(*labels) if labels else F.array().cast("array<string>")
        keys = F.filter(arr, lambda x: x.isNotNull())
        if not self.additional:
            present_keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
            names = self.names()
            extra = F.filter(present_keys, lambda k: ~k.isin(*names)) if names else present_keys
            keys = F.concat(keys, extra)
        return F.when(is_obj, F.array_sort(F.array_distinct(keys))).otherwise(F.array(F.lit(ROOT)))


def compile_schema(schema: dict) -> CompiledSchema:
    """Check ``schema`` against the supported keywords and reduce it to its checks."""
    if not isinstance(schema, dict):
        raise SchemaError("a schema must be a JSON object")
    unknown = set(schema) - _ROOT_KEYWORDS
    if unknown:
        raise SchemaError(f"unsupported root keywords {sorted(unknown)}")
    if schema.get("type", "object") != "object":
        raise SchemaError("only object payloads can be validated")
    properties = dict(schema.get("properties", {}))
    for spec in properties.values():
        check_keywords(spec)
    additional = schema.get("additionalProperties", True)
    if not isinstance(additional, bool):
        raise SchemaError("additionalProperties must be true or false")
    return CompiledSchema(properties, tuple(schema.get("required", [])), additional)


class SchemaRegistry:
    """Named schemas. A record naming no schema, or an unregistered one, is
    only required to be a JSON object."""

    def __init__(self, schemas: dict[str, dict] | None = None):
        self._compiled: dict[str, CompiledSchema] = {}
        for name, schema in (schemas or {}).items():
            self.add_schema(name, schema)

    def add_schema(self, name: str, schema: dict) -> None:
        self._compiled[name] = compile_schema(schema)

    def names(self) -> list[str]:
        return sorted(self._compiled)

    def with_failing_keys(self, df: DataFrame, data: str, schema_name: Column,
                          out: str = "failed_keys", parsed: str | None = None) -> DataFrame:
        """Add ``out``: failing keys of JSON text column ``data`` under the named schema.

        The payload is parsed once, and each checked property is read once,
        in projections of their own, so the checks of every schema share them.
        ``parsed`` names a column that already holds ``payload.parse`` of ``data``.
        """
        cols = df.columns
        staged = df.withColumn("_schema", schema_name).withColumn("_v", F.col(parsed) if parsed else payload.parse(F.col(data)))
        props = sorted({n for c in self._compiled.values() for n in c.names()})
        tags = {n: f"_p{i}" for i, n in enumerate(props)}
        probe_cols = [c for n in props for c in _Probe.columns(payload.field(F.col("_v"), n), tags[n])]
        staged = staged.select("*", payload.is_object(F.col("_v")).alias("_is_obj"), *probe_cols)
        probes = {n: _Probe(tags[n]) for n in props}
        v, is_obj = F.col("_v"), F.col("_is_obj")
        expr = None
        for name, compiled in self._compiled.items():
            branch = compiled.failing_keys(v, probes, is_obj)
            test = F.col("_schema") == F.lit(name)
            expr = F.when(test, branch) if expr is None else expr.when(test, branch)
        fallback = F.when(is_obj, F.array().cast("array<string>")).otherwise(F.array(F.lit(ROOT)))
        keys = fallback if expr is None else expr.otherwise(fallback)
        return staged.select(*cols, keys.alias(out))


def _payload_schema(required: list[str], types: dict[str, str]) -> dict:
    props = {
        "amount": {"type": "number", "minimum": 0},
        "status": {"enum": ["new", "active", "closed"]},
    }
    for key, t in types.items():
        props[key] = {"type": t}
    return {"type": "object", "required": required, "properties": props}


# The payload schemas of the registered sources.
DEFAULT_SCHEMAS = {
    "event_v1": _payload_schema(["id", "source_name", "updated_at"],
                                {"id": "integer", "source_name": "string", "updated_at": "string"}),
    "order_v1": _payload_schema(["id", "amount", "status"], {"id": "integer"}),
    "metric_v2": _payload_schema(["id", "created_at"], {"id": "integer", "created_at": "string"}),
}


def default_registry() -> SchemaRegistry:
    """A registry holding the payload schemas of the registered sources."""
    return SchemaRegistry(DEFAULT_SCHEMAS)
