"""JSON Schema validation using Spark's built-in variant functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OBJECT_TYPE = "map<string, variant>"


def parse_json_strict(text: Column | str) -> Column:
    """Parse ``text`` as a variant, returning null unless the entire string is one JSON value.

    Spark's own parser ignores trailing content and reads "3 apples" as 3.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("[["), text, F.lit("],0]")))
    is_complete = F.try_variant_get(wrapped, "$[1]", "int").isNotNull()
    is_single_value = F.try_variant_get(wrapped, "$[0][1]", "variant").isNull()
    return F.when(
        is_complete & is_single_value, F.try_variant_get(wrapped, "$[0][0]", "variant")
    )


def schema_violations(value: Column, schema: Column) -> Column:
    """Validate the variant ``value`` and return sorted violations such as ``$.stops[1]: type``.

    The supported keywords are ``type``, ``enum``, ``required``, ``properties``,
    ``additionalProperties``, ``items``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``,
    ``minItems`` and ``maxItems``; others are ignored. Nested values are validated breadth-first to
    any depth. A null value or schema returns an empty array.
    """
    max_depth = (
        F.regexp_count(F.to_json(schema), F.lit(r"(?i)(items|properties)\"")) + 1
    )
    root = F.array(_make_node(F.lit("$"), value, schema))
    empty = F.array().cast("array<string>")

    def validate_level(state: Column, _: Column) -> Column:
        violations = F.flatten(F.transform(state["nodes"], _node_violations))
        children = F.flatten(F.transform(state["nodes"], _child_nodes))
        return F.struct(
            F.filter(children, lambda child: child["schema"].isNotNull()).alias(
                "nodes"
            ),
            F.concat(state["found"], violations).alias("found"),
        )

    initial_state = F.struct(root.alias("nodes"), empty.alias("found"))
    violations = F.aggregate(
        F.sequence(F.lit(1), max_depth), initial_state, validate_level
    )["found"]
    return F.when(
        value.isNotNull() & schema.isNotNull(), F.array_sort(violations)
    ).otherwise(empty)


def json_type(value: Column) -> Column:
    """Return the JSON Schema type of a variant, using "number" for all numeric values."""
    type_by_prefix = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    type_map = F.create_map(
        *(F.lit(text) for pair in type_by_prefix.items() for text in pair)
    )
    type_name = F.try_element_at(type_map, F.left(F.to_json(value), F.lit(1)))
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    value_type = json_type(value).alias("type")
    return F.struct(
        path.alias("path"), value.alias("value"), schema.alias("schema"), value_type
    )


def _node_violations(node: Column) -> Column:
    """Return the violations of a single node without validating its children."""
    value, value_type = node["value"], node["type"]

    def get_keyword(name: str, data_type: str = "double") -> Column:
        return F.try_variant_get(node["schema"], f"$.{name}", data_type)

    number = F.when(value_type == "number", value.try_cast("double"))
    length = F.when(value_type == "string", F.length(value.cast("string")))
    item_count = F.array_size(value.try_cast("array<variant>"))
    allowed_types = F.coalesce(
        get_keyword("type", "array<string>"), F.array(get_keyword("type", "string"))
    )
    has_allowed_type = F.arrays_overlap(
        allowed_types,
        F.array(value_type, F.when(number % 1 == 0, "integer").otherwise(value_type)),
    )
    enum_values = F.transform(
        get_keyword("enum", "array<variant>"), lambda item: F.to_json(item)
    )
    failure_conditions = {
        "not allowed": F.to_json(node["schema"]) == "false",
        "type": ~has_allowed_type,
        "enum": ~F.array_contains(enum_values, F.to_json(value)),
        "minimum": number < get_keyword("minimum"),
        "maximum": number > get_keyword("maximum"),
        "minLength": length < get_keyword("minLength"),
        "maxLength": length > get_keyword("maxLength"),
        "minItems": item_count < get_keyword("minItems"),
        "maxItems": item_count > get_keyword("maxItems"),
    }
    violations = [
        F.when(failed, F.concat(node["path"], F.lit(f": {name}")))
        for name, failed in failure_conditions.items()
    ]
    missing = F.array_except(
        get_keyword("required", "array<string>"),
        F.map_keys(value.try_cast(_JSON_OBJECT_TYPE)),
    )
    missing = F.transform(
        missing, lambda name: F.format_string("%s.%s: required", node["path"], name)
    )
    return F.array_compact(
        F.concat(F.array(*violations), F.coalesce(missing, F.array()))
    )


def _child_nodes(node: Column) -> Column:
    """Return a node for each object property or array element, paired with its subschema."""
    path, schema = node["path"], node["schema"]

    def make_property_node(entry: Column) -> Column:
        property_schema = F.try_element_at(
            F.try_variant_get(schema, "$.properties", _JSON_OBJECT_TYPE), entry["key"]
        )
        subschema = F.coalesce(
            property_schema,
            F.try_variant_get(schema, "$.additionalProperties", "variant"),
        )
        return _make_node(
            F.concat_ws(".", path, entry["key"]), entry["value"], subschema
        )

    def make_item_node(value: Column, index: Column) -> Column:
        subschema = F.try_variant_get(schema, "$.items", "variant")
        return _make_node(F.format_string("%s[%d]", path, index), value, subschema)

    properties = F.transform(
        F.map_entries(node["value"].try_cast(_JSON_OBJECT_TYPE)), make_property_node
    )
    return F.coalesce(
        properties,
        F.transform(node["value"].try_cast("array<variant>"), make_item_node),
        F.array(),
    )
