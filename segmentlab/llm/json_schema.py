"""JSON Schema validation as a Spark SQL expression over variants."""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmentlab.llm.frames import let

# For each JSON type, a regex that matches the start of the schema_of_variant output.
_TYPE_PATTERNS = {
    "object": "^OBJECT",
    "array": "^ARRAY",
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
    "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)",
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))",
}

# Type-specific keywords that bound a number's value, or the length of a string or an array.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_variant(text: Column) -> Column:
    """Parse JSON text into a variant, or null if it is malformed or has duplicate object keys."""
    # Spark's parser stops after the first value, so wrap in an array to detect trailing content.
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    return let(items, lambda values: F.when(F.size(values) == 2, values[0]))


def matches_schema(value: Column, schema: Mapping | bool) -> Column:
    """Check whether a variant conforms to a schema. Raise ValueError for unsupported keywords."""
    if isinstance(schema, bool):
        return F.lit(schema)
    if (
        unsupported := set(schema)
        - _VALIDATION_KEYWORDS
        - set(_BOUND_KEYWORDS)
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    return F.coalesce(
        reduce(operator.and_, _build_schema_checks(value, schema), F.lit(True)),
        F.lit(False),
    )


def _build_schema_checks(value: Column, schema: Mapping) -> Iterator[Column]:
    def has_type(*json_types: str) -> Column:
        variant_type = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
        return variant_type.rlike(
            "|".join(_TYPE_PATTERNS[json_type] for json_type in json_types)
        )

    string = F.try_variant_get(value, "$", "string")
    items = F.try_variant_get(value, "$", "array<variant>")
    fields = F.try_variant_get(value, "$", "map<string, variant>")
    number = F.try_variant_get(value, "$", "double")
    operands = {"number": number, "string": F.length(string), "array": F.size(items)}

    if json_types := schema.get("type"):
        yield (
            has_type(json_types)
            if isinstance(json_types, str)
            else has_type(*json_types)
        )
    if "enum" in schema:
        allowed_values = [
            F.to_json(F.parse_json(F.lit(json.dumps(x)))) for x in schema["enum"]
        ]
        yield F.coalesce(F.to_json(value), F.lit("null")).isin(allowed_values)
    for keyword, (json_type, compare) in _BOUND_KEYWORDS.items():
        if keyword in schema:
            yield ~has_type(json_type) | compare(operands[json_type], schema[keyword])
    if "pattern" in schema:
        yield ~has_type("string") | string.rlike(schema["pattern"])
    if "items" in schema:
        yield ~has_type("array") | F.forall(
            items, lambda item: matches_schema(item, schema["items"])
        )
    for name in schema.get("required", ()):
        yield ~has_type("object") | F.map_contains_key(fields, name)
    if "properties" in schema or "additionalProperties" in schema:
        entries = F.map_entries(fields)
        yield ~has_type("object") | F.forall(
            entries, lambda entry: _field_matches_schema(entry, schema)
        )


def _field_matches_schema(entry: Column, schema: Mapping) -> Column:
    is_valid = matches_schema(entry["value"], schema.get("additionalProperties", True))
    for name, subschema in schema.get("properties", {}).items():
        is_valid = F.when(
            entry["key"] == name, matches_schema(entry["value"], subschema)
        ).otherwise(is_valid)
    return is_valid
