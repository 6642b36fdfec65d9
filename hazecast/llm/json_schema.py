"""Checking JSON values against JSON schemas that are data themselves. Only built-in functions are used.

The keywords `type`, `enum`, `minimum`, `maximum`, `required`, `properties`, `additionalProperties` and `items`
are checked, at any depth. Other keywords are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.llm.columns import let

_OBJECT_TYPE = "map<string, variant>"
_ARRAY_TYPE = "array<variant>"
_STRING_ARRAY_TYPE = "array<string>"


def schema_violations(value: Column, schema_text: Column) -> Column:
    """Where and how the variant `value` breaks a schema, as in `$.city: wrong type`; outer levels come first.

    Value and schema are walked together, one level per step. A schema has no more levels than opening braces.
    """

    def descend(walk: Column, _: Column) -> Column:
        found = F.concat(
            walk["found"], F.flatten(F.transform(walk["nodes"], _node_violations))
        )
        return F.struct(
            F.flatten(F.transform(walk["nodes"], _children)).alias("nodes"),
            found.alias("found"),
        )

    root = _make_node(F.lit("$"), value, F.try_parse_json(schema_text))
    start = F.struct(
        F.array(root).alias("nodes"), F.array().cast(_STRING_ARRAY_TYPE).alias("found")
    )
    levels = F.sequence(
        F.lit(0), F.coalesce(F.regexp_count(schema_text, F.lit(r"\{")), F.lit(0))
    )
    return F.aggregate(levels, start, descend)["found"]


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_schema_keyword(node: Column, name: str, kind: str) -> Column:
    return F.try_variant_get(node["schema"], f"$.{name}", kind)


def _get_members(node: Column) -> Column:
    return F.try_variant_get(node["value"], "$", _OBJECT_TYPE)


def _children(node: Column) -> Column:
    """The members and elements of a value that the schema says something about."""

    def member(entry: Column) -> Column:
        declared = F.try_element_at(
            _get_schema_keyword(node, "properties", _OBJECT_TYPE), entry["key"]
        )
        schema = F.coalesce(
            declared, _get_schema_keyword(node, "additionalProperties", "variant")
        )
        return _make_node(
            F.concat_ws(".", node["path"], entry["key"]), entry["value"], schema
        )

    def element(value: Column, at: Column) -> Column:
        return _make_node(
            F.format_string("%s[%d]", node["path"], at),
            value,
            _get_schema_keyword(node, "items", "variant"),
        )

    members = F.transform(F.map_entries(_get_members(node)), member)
    elements = F.transform(F.try_variant_get(node["value"], "$", _ARRAY_TYPE), element)
    return F.filter(
        F.coalesce(members, elements, F.array()),
        lambda child: child["schema"].isNotNull(),
    )


def _node_violations(node: Column) -> Column:
    def check(text: Column) -> Column:
        number = _parse_number(text)
        allowed = F.coalesce(
            _get_schema_keyword(node, "type", _STRING_ARRAY_TYPE),
            F.array(_get_schema_keyword(node, "type", "string")),
        )
        choices = F.transform(
            _get_schema_keyword(node, "enum", _ARRAY_TYPE), _json_text
        )
        beyond = (number < _get_schema_keyword(node, "minimum", "double")) | (
            number > _get_schema_keyword(node, "maximum", "double")
        )
        faults = F.array(
            F.when(F.to_json(node["schema"]) == "false", ": not allowed"),
            F.when(
                ~F.arrays_overlap(allowed, _infer_json_types(text, number)),
                ": wrong type",
            ),
            F.when(~F.array_contains(choices, text), ": not a listed value"),
            F.when(beyond, ": out of range"),
        )
        absent = F.array_except(
            _get_schema_keyword(node, "required", _STRING_ARRAY_TYPE),
            F.map_keys(_get_members(node)),
        )
        missing = F.transform(
            absent, lambda name: F.format_string(".%s: missing", name)
        )
        found = F.concat(
            F.filter(faults, lambda fault: fault.isNotNull()),
            F.coalesce(missing, F.array()),
        )
        return F.transform(found, lambda fault: F.concat(node["path"], fault))

    return let(_json_text(node["value"]), check)


def _json_text(value: Column) -> Column:
    return F.coalesce(F.to_json(value), F.lit("null"))


def _parse_number(text: Column) -> Column:
    """The number that a JSON text is, or null. Other texts are not cast, since each failed cast builds an exception."""
    return F.when(
        F.lit("-0123456789").contains(F.substring(text, 1, 1)), text.try_cast("double")
    )


def _infer_json_types(text: Column, number: Column) -> Column:
    """The schema types that a JSON text has."""
    kind = (
        F.when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.startswith('"'), "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text == "null", "null")
        .otherwise("number")
    )
    return F.when(number % 1 == 0, F.lit(["number", "integer"])).otherwise(
        F.array(kind)
    )
