"""Strict JSON parsing, canonicalization and schema validation using built-in Spark expressions."""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenantlens.llm.expressions import let

Schema = Mapping[str, Any]

# Matches a reference to another call's result. References are valid against any schema.
REFERENCE_PATTERN = r'\{"\$ref":("(?:[^"\\]++|\\.)*+")\}'

# Regexes that identify each JSON type from a value's canonical text.
TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": "^[-0-9]",
    "integer": r"^-?[0-9]+(\.0)?$",
    "boolean": "^(true|false)$",
    "null": "^null$",
}

CHECKED_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_json_strict(text: Column) -> Column:
    """Parse text as a variant, or null unless it is exactly one JSON value with no duplicate keys.

    Spark's parser ignores trailing content. No trailing content is valid in both an array and an
    object, so the text is required to parse when wrapped in each.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(text))


def canonical(value: Column) -> Column:
    """Serialize a variant to compact JSON with sorted keys, minimal escapes and no trailing zeros."""
    return F.to_json(value)


def find_violations(value: Column, schema: Schema, path: Column) -> Column:
    """Validate a variant against a JSON Schema and return an array of '<path>: <keyword>' errors.

    A missing value has no violations. Unsupported keywords raise instead of passing silently.
    """
    unsupported = set(schema) - CHECKED_KEYWORDS - ANNOTATION_KEYWORDS
    if unsupported:
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )

    def validate(text: Column) -> Column:
        keyword_errors = [
            F.when(~is_valid, F.concat(path, F.lit(f": {keyword}")))
            for keyword, is_valid in _keyword_conditions(value, text, schema)
        ]
        direct_errors = F.array_compact(F.array(*keyword_errors).cast("array<string>"))
        error_arrays = F.array_compact(
            F.array(direct_errors, *_nested_violations(value, schema, path))
        )
        return F.when(~text.rlike(f"^{REFERENCE_PATTERN}$"), F.flatten(error_arrays))

    return F.coalesce(let(canonical(value), validate), F.array())


def _keyword_conditions(
    value: Column, text: Column, schema: Schema
) -> Iterator[tuple[str, Column]]:
    """Yield (keyword, is_valid) pairs, null where the keyword does not apply to the value's type."""

    def cast_if_type(json_type: str, spark_type: str) -> Column:
        return F.when(
            text.rlike(TYPE_PATTERNS[json_type]),
            F.try_variant_get(value, "$", spark_type),
        )

    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", text.rlike("|".join(TYPE_PATTERNS[name] for name in type_names))
    if "enum" in schema:
        choices = [
            canonical(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        ]
        yield "enum", text.isin(choices)
    if "pattern" in schema:
        yield "pattern", cast_if_type("string", "string").rlike(schema["pattern"])
    measures = {
        ("minimum", "maximum"): cast_if_type("number", "double"),
        ("minLength", "maxLength"): F.length(cast_if_type("string", "string")),
        ("minItems", "maxItems"): F.array_size(cast_if_type("array", "array<variant>")),
    }
    for (min_keyword, max_keyword), measure in measures.items():
        if min_keyword in schema:
            yield min_keyword, measure >= schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, measure <= schema[max_keyword]


def _nested_violations(value: Column, schema: Schema, path: Column) -> Iterator[Column]:
    """Yield violation arrays for the value's elements or fields; null if it has no such children."""

    def child_path(name: Column) -> Column:
        return F.concat(path, F.lit("/"), name.cast("string"))

    def format_violations(names: Column, keyword: str) -> Column:
        return F.transform(
            names, lambda name: F.concat(child_path(name), F.lit(f": {keyword}"))
        )

    def validate_field(name: Column, subschema: Schema) -> Column:
        field = F.try_element_at(fields, name)
        return let(
            field,
            lambda field_value: find_violations(
                field_value, subschema, child_path(name)
            ),
        )

    if "items" in schema:
        elements = F.try_variant_get(value, "$", "array<variant>")
        item_schema = schema["items"]
        yield F.flatten(
            F.transform(
                elements, lambda x, i: find_violations(x, item_schema, child_path(i))
            )
        )

    fields = F.try_variant_get(value, "$", "map<string, variant>")
    properties = schema.get("properties", {})
    if schema.get("required"):
        yield format_violations(
            F.array_except(F.lit(list(schema["required"])), F.map_keys(fields)),
            "required",
        )
    for name in sorted(properties):
        yield validate_field(F.lit(name), properties[name])

    extra_keys = F.filter(F.map_keys(fields), lambda name: ~name.isin(list(properties)))
    additional_schema = schema.get("additionalProperties", True)
    if additional_schema is False:
        yield format_violations(extra_keys, "additionalProperties")
    elif additional_schema is not True:
        yield F.flatten(
            F.transform(
                extra_keys, lambda name: validate_field(name, additional_schema)
            )
        )
