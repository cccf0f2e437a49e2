"""Helpers for decoding and parsing JSON from string and binary columns."""

import operator
import secrets
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    StructType,
    VariantType,
)

from tailback.schemas import build_schema

# Messages may contain an unquoted NaN; external documents must be standard JSON.
MESSAGE_JSON_OPTIONS = {"allowSingleQuotes": "false"}
STANDARD_JSON_OPTIONS = MESSAGE_JSON_OPTIONS | {"allowNonNumericNumbers": "false"}

# The field name is random so that input data cannot forge it.
_SENTINEL = f"_{secrets.token_hex(6)}"


def decode_utf8(col_name: str) -> Column:
    """Decode a binary column as UTF-8, using the replacement character for invalid bytes."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into its fields, evaluating it once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse
    a message once per validation rule. Using a generator blocks this predicate pushdown.
    """
    return F.inline(F.array(struct))


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap `text` in a JSON array with a sentinel to detect trailing content.

    Spark's parser ignores anything after the first value. The sentinel is parsed as the second
    element only if the text is exactly one JSON value.
    """
    return F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL}":true}}]'))


def is_json(text: Column, options: dict = STANDARD_JSON_OPTIONS) -> Column:
    """Return true if `text` is a single JSON value with no trailing content. Never returns null."""
    second_element = F.get(
        F.from_json(_wrap_with_sentinel(text), "array<string>", options), 1
    )
    return second_element.contains(_SENTINEL).eqNullSafe(True)


def with_json_object(
    df: DataFrame,
    col_name: str,
    text: Column,
    schema: StructType,
    options: dict = MESSAGE_JSON_OPTIONS,
) -> DataFrame:
    """Parse `text` once into a struct column, which is null unless the text is one JSON object.

    A field with a type mismatch becomes null without affecting the other fields.
    """
    wrapper_schema = ArrayType(build_schema(schema, **{_SENTINEL: BooleanType()}))
    parsed = F.explode(
        F.array(F.from_json(_wrap_with_sentinel(text), wrapper_schema, options))
    )
    value = F.when(
        F.get(col_name, 1)[_SENTINEL], F.get(col_name, 0).dropFields(_SENTINEL)
    )
    return df.withColumn(col_name, parsed).withColumn(col_name, value)


def cast_variant_entries(entries: Column, element_schema: StructType) -> Column:
    """Convert an array of variants to an array of structs, mapping non-object entries to null."""

    def parse_object(text: Column) -> Column:
        return F.from_json(
            F.when(text.startswith("{"), text), element_schema, MESSAGE_JSON_OPTIONS
        )

    return F.transform(entries, lambda variant: parse_object(F.to_json(variant)))


def _get_struct_array_fields(schema: StructType) -> dict[str, StructType]:
    element_types = {
        f.name: f.dataType.elementType
        for f in schema
        if isinstance(f.dataType, ArrayType)
    }
    return {
        name: dtype
        for name, dtype in element_types.items()
        if isinstance(dtype, StructType)
    }


def _get_double_fields(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, DoubleType)]


def _reparse_conditions(parsed: Column, schema: StructType) -> Iterator[Column]:
    """Yield conditions that flag a message for strict reparsing.

    Spark's parser has two quirks: it coerces the string "NaN" to a number, and it returns null for
    an array with mixed element types.
    """
    numeric_cols = [parsed[name] for name in _get_double_fields(schema)]
    for name, element_schema in _get_struct_array_fields(schema).items():
        yield parsed.isNotNull() & parsed[name].isNull()
        numeric_cols += [
            f(parsed[name][n])
            for n in _get_double_fields(element_schema)
            for f in (F.array_min, F.array_max)
        ]
    # Spark orders NaN above infinity, so this comparison also matches NaN.
    yield from (F.abs(column) >= float("inf") for column in numeric_cols)


def _parse_strictly(text: Column, schema: StructType) -> Column:
    array_fields = _get_struct_array_fields(schema)
    field_pattern = "|".join(
        name
        for struct in (schema, *array_fields.values())
        for name in _get_double_fields(struct)
    )
    sanitized = F.regexp_replace(
        text, rf'("(?:{field_pattern})"\s*:\s*)"(?:[^"\\]|\\.)*+"', "$1null"
    )
    variant_schema = build_schema(
        schema, **dict.fromkeys(array_fields, ArrayType(VariantType()))
    )
    parsed = F.from_json(sanitized, variant_schema, MESSAGE_JSON_OPTIONS)
    fields = {name: parsed[name] for name in schema.names}
    fields |= {
        name: cast_variant_entries(parsed[name], element_schema)
        for name, element_schema in array_fields.items()
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def with_json_fields(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Add the JSON fields in `text` as columns, reparsing only potentially misparsed messages."""
    first_pass = F.col("_message")
    needs_reparse = reduce(
        operator.or_, _reparse_conditions(first_pass, schema), F.lit(False)
    )
    fields = F.when(needs_reparse, _parse_strictly(text, schema)).otherwise(first_pass)
    return with_json_object(df, "_message", text, schema).select(
        *df.columns, expand_struct_once(fields)
    )
