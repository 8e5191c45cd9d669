"""Validate tool call arguments against JSON schemas using Spark's variant functions.

Supported keywords are ``type``, ``enum``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``,
``required``, ``properties``, ``additionalProperties`` and ``items``, at any nesting depth.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each tool name to the JSON schema of its arguments.
Tools = Mapping[str, Mapping[str, Any]]

_OBJECT_TYPE = "map<string,variant>"
_ARRAY_TYPE = "array<variant>"
# A serialised value that starts with any other character is a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def validate_arguments(tool: Column, arguments: Column, tools: Tools) -> Column:
    """What is wrong with a tool's variant ``arguments``, such as ``$.city: missing``."""
    schema = F.try_element_at(
        F.parse_json(F.lit(json.dumps(dict(tools)))).cast(_OBJECT_TYPE), tool
    )
    depth = max(map(_depth, tools.values()), default=0)
    return (
        F.when(schema.isNull(), F.lit(["unknown tool"]))
        .when(arguments.isNull(), F.lit(["malformed arguments"]))
        .otherwise(
            _validate_nodes(F.array(_build_node(F.lit("$"), arguments, schema)), depth)
        )
    )


def _depth(schema: Mapping[str, Any] | bool | None) -> int:
    """Return the maximum nesting depth of a schema, excluding the root."""
    if not isinstance(schema, Mapping):
        return 0
    subschemas = [*schema.get("properties", {}).values()]
    subschemas += [
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    ]
    return 1 + max(map(_depth, subschemas)) if subschemas else 0


def _validate_nodes(nodes: Column, depth: int) -> Column:
    return F.flatten(F.transform(nodes, lambda node: _validate_node(node, depth)))


def _validate_node(node: Column, depth: int) -> Column:
    path, value, json_type, schema = (
        node[name] for name in ("path", "value", "kind", "schema")
    )

    def get_keyword(keyword: str, data_type: str = "variant") -> Column:
        return F.try_variant_get(schema, f"$.{keyword}", data_type)

    number = F.when(json_type == "number", value.try_cast("double"))
    length = F.when(json_type == "string", F.length(value.cast("string")))
    fields = F.when(json_type == "object", value.try_cast(_OBJECT_TYPE))
    actual_types = F.array(
        json_type, F.when(number % 1 == 0, "integer").otherwise(json_type)
    )
    allowed_types = F.coalesce(
        get_keyword("type", "array<string>"), F.array(get_keyword("type", "string"))
    )
    enum_values = F.transform(get_keyword("enum", _ARRAY_TYPE), _to_json)
    checks = {
        "not allowed": ~schema.try_cast("boolean"),
        "wrong type": ~F.arrays_overlap(allowed_types, actual_types),
        "not a listed value": ~F.array_contains(enum_values, _to_json(value)),
        "too small": number < get_keyword("minimum", "double"),
        "too large": number > get_keyword("maximum", "double"),
        "too short": length < get_keyword("minLength", "int"),
        "too long": length > get_keyword("maxLength", "int"),
    }
    missing = F.array_except(
        get_keyword("required", "array<string>"), F.map_keys(fields)
    )
    errors = [
        F.array(
            *(
                F.when(checks[label], F.concat(path, F.lit(f": {label}")))
                for label in checks
            )
        ),
        F.transform(
            missing, lambda name: F.concat(path, F.lit("."), name, F.lit(": missing"))
        ),
    ]
    if depth:

        def build_field_node(entry: Column) -> Column:
            declared_schema = F.try_element_at(
                get_keyword("properties", _OBJECT_TYPE), entry["key"]
            )
            subschema = F.coalesce(declared_schema, get_keyword("additionalProperties"))
            return _build_node(
                F.concat(path, F.lit("."), entry["key"]), entry["value"], subschema
            )

        def build_item_node(item: Column, index: Column) -> Column:
            return _build_node(
                F.format_string("%s[%d]", path, index), item, get_keyword("items")
            )

        children = F.coalesce(
            F.transform(F.map_entries(fields), build_field_node),
            F.when(
                json_type == "array",
                F.transform(value.try_cast(_ARRAY_TYPE), build_item_node),
            ),
        )
        errors.append(_validate_nodes(children, depth - 1))
    return F.array_compact(F.flatten(F.array_compact(F.array(*errors))))


def _build_node(path: Column, value: Column, schema: Column) -> Column:
    """Pack a value with its path, JSON type and schema to avoid recomputing them per check."""
    fields = {"path": path, "value": value, "kind": _json_type(value), "schema": schema}
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _to_json(value: Column) -> Column:
    return F.coalesce(F.to_json(value), F.lit("null"))


def _json_type(value: Column) -> Column:
    types = F.map_from_arrays(
        F.lit(list(_JSON_TYPE_BY_FIRST_CHAR)),
        F.lit(list(_JSON_TYPE_BY_FIRST_CHAR.values())),
    )
    return F.coalesce(
        F.try_element_at(types, F.left(_to_json(value), F.lit(1))), F.lit("number")
    )
