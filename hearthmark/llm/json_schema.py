"""Validate JSON values against a JSON Schema using column expressions."""

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_NESTING_KEYWORDS = {"properties", "required", "additionalProperties", "items"}


def schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's schema violations as an array of "path keyword". SQL null has none.

    Unsupported keywords raise ``ValueError`` rather than being silently ignored.
    """
    variant_type = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    number = F.when(
        variant_type.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )
    text = F.when(variant_type == "STRING", value.try_cast("string"))
    items = value.try_cast("array<variant>")
    type_checks = {
        "null": variant_type == "VOID",
        "boolean": variant_type == "BOOLEAN",
        "integer": (number % 1).eqNullSafe(0),
        "number": number.isNotNull(),
        "string": variant_type == "STRING",
        "array": variant_type == "ARRAY",
        "object": variant_type == "OBJECT",
    }
    validators = {
        "type": lambda names: reduce(
            or_, (type_checks[name] for name in _as_list(names))
        ),
        "enum": lambda options: F.to_json(value).isin(
            [_canonical_json(option) for option in options]
        ),
        "const": lambda expected: F.to_json(value) == _canonical_json(expected),
        "minimum": lambda bound: number >= bound,
        "maximum": lambda bound: number <= bound,
        "minLength": lambda bound: F.length(text) >= bound,
        "maxLength": lambda bound: F.length(text) <= bound,
        "pattern": text.rlike,
        "minItems": lambda bound: F.array_size(items) >= bound,
        "maxItems": lambda bound: F.array_size(items) <= bound,
    }
    if (
        unsupported := schema.keys()
        - validators.keys()
        - _NESTING_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"Unsupported schema keywords at {path}: {', '.join(sorted(unsupported))}."
        )
    violation_arrays = [
        F.when(
            value.isNotNull() & ~validator(schema[keyword]),
            _single_violation(f"{path} {keyword}"),
        )
        for keyword, validator in validators.items()
        if keyword in schema
    ]
    violation_arrays += _field_violations(
        value.try_cast("map<string, variant>"), schema, path
    )
    if "items" in schema:
        violation_arrays.append(
            _element_violations(items, schema["items"], f"{path}[]")
        )
    empty_array = F.array().cast("array<string>")
    return F.concat(
        empty_array,
        *(F.coalesce(violations, empty_array) for violations in violation_arrays),
    )


def _field_violations(fields: Column, schema: Mapping, path: str) -> Iterator[Column]:
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield F.when(
            ~F.map_contains_key(fields, name),
            _single_violation(f"{path}.{name} required"),
        )
    for name, subschema in properties.items():
        yield schema_violations(fields[name], subschema, f"{path}.{name}")
    additional_values = F.map_values(
        F.map_filter(fields, lambda name, _: ~name.isin(list(properties)))
    )
    additional_schema = schema.get("additionalProperties", True)
    if isinstance(additional_schema, Mapping):
        yield _element_violations(additional_values, additional_schema, f"{path}.*")
    elif not additional_schema:
        yield F.when(
            F.array_size(additional_values) > 0,
            _single_violation(f"{path} additionalProperties"),
        )


def _element_violations(values: Column, schema: Mapping, path: str) -> Column:
    return F.flatten(
        F.transform(values, lambda value: schema_violations(value, schema, path))
    )


def _single_violation(violation: str) -> Column:
    return F.array(F.lit(violation))


def _as_list(names: str | list[str]) -> list[str]:
    return [names] if isinstance(names, str) else names


def _canonical_json(constant: object) -> Column:
    return F.to_json(F.parse_json(F.lit(json.dumps(constant))))
