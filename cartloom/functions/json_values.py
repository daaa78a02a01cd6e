"""Strict JSON parsing into variants, and lenient casting of the parsed values.

Spark's JSON functions stop after the first value and ignore trailing content. To reject such
input, the text is wrapped in an array, ``[<text>,[<sentinel>]]``, where the sentinel is a hash of
the text. The sentinel is parsed as the second element only if the text is exactly one JSON value,
so a single pass both validates and parses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from cartloom.functions.money import finite_or_null

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PLAIN_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"
_SHORT_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
_LOSSY_NUMBER_PATTERN = r"-0|-?(?:0|[1-9]\d*)(?:\.\d*0|(?:\.\d+)?[eE][+-]?\d+)"
_CAST_ERRORS_SCHEMA = "array<struct<field:string,value:string>>"


def parse_json_array(text: Column) -> Column:
    """Parse text into an array of variants; return null unless it is one valid JSON array."""
    return _parse_with_sentinel(
        text, "array<variant>", lambda sentinel: F.to_json(F.get(sentinel, 0))
    )


def parse_json_value(text: Column) -> Column:
    """Parse text into a variant; return null unless it is one valid JSON value."""
    return _parse_with_sentinel(
        text, "variant", lambda sentinel: F.try_variant_get(sentinel, "$[0]", "string")
    )


def _parse_with_sentinel(
    text: Column, element_type: str, extract_sentinel: Callable[[Column], Column]
) -> Column:
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(",["), sentinel, F.lit("]]"))
    parsed = F.from_json(wrapped, f"array<{element_type}>", _STRICT_JSON_OPTIONS)
    validated = F.filter(
        F.array(parsed), lambda pair: extract_sentinel(F.get(pair, 1)) == sentinel
    )
    return F.get(F.get(validated, 0), 0)


def with_parsed_json(df: DataFrame, output_col: str, parsed: Column) -> DataFrame:
    """Add the result of ``parse_json_array`` or ``parse_json_value`` as a column.

    The single-element explode stops Catalyst from inlining the parse into filters on the column.
    See also ``allow_repeated_json_keys``.
    """
    return df.withColumn(output_col, F.explode(F.array(parsed)))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type, inferred from the first character of its serialized form."""
    types = {"{": "object", "[": "array", '"': "string", "n": "null"}
    types |= dict.fromkeys("tf", "boolean")
    type_by_first_char = F.create_map(
        *[F.lit(part) for pair in types.items() for part in pair]
    )
    return F.coalesce(
        type_by_first_char[F.left(F.to_json(value), F.lit(1))], F.lit("number")
    )


def extract_raw_text(value: Column, path: str | Column) -> Column:
    """Extract the value at a path as a string; return null if it is missing or JSON null."""
    return F.try_variant_get(value, path, "string")


def extract_string(value: Column, path: str) -> Column:
    """Extract the JSON string at a path; return null for any other type."""
    return F.when(
        _variant_type_at(value, path) == "STRING", extract_raw_text(value, path)
    )


def text_at(value: Column, path: str) -> Column:
    """Extract the string at a path unchanged, or serialize any other value as JSON."""
    return _cast_to_string(extract_raw_text(value, path), _variant_type_at(value, path))


def whole_number_at(value: Column, path: str) -> Column:
    """Extract a number or quoted plain decimal as a bigint; return null for anything else.

    Fractional values are rounded half away from zero.
    """
    return _cast_to_bigint(extract_raw_text(value, path), _variant_type_at(value, path))


def real_number_at(value: Column, path: str) -> Column:
    """Extract a number or quoted plain decimal as a finite double; otherwise return null."""
    return _cast_to_double(extract_raw_text(value, path), _variant_type_at(value, path))


def quote_lossy_numbers(text: Column, schema: StructType) -> Column:
    """Quote numbers in the schema's string fields if parsing would change their formatting.

    A variant stores only the numeric value, so -37.3150 would become -37.315 and 1e2 would
    become 100.0.
    """
    pattern = (
        rf"({_build_string_key_pattern(schema)})({_LOSSY_NUMBER_PATTERN})(?=\s*[,}}])"
    )
    return F.regexp_replace(text, pattern, '$1"$2"')


def extract_order_sensitive_elements(text: Column, schema: StructType) -> Column:
    """Return each element's JSON text if any string field holds an object or array.

    Variants sort object keys, so these rare arrays need a second parse to preserve key order.
    All other inputs return an empty array.
    """
    is_nested = text.rlike(rf"{_build_string_key_pattern(schema)}[{{\[]")
    return F.coalesce(F.when(is_nested, F.from_json(text, "array<string>")), F.array())


def conform_to_schema(
    df: DataFrame, variant_col: str, json_text_col: str, schema: StructType
) -> DataFrame:
    """Replace a variant column with ``typed``, its value cast to the schema, and ``misfits``.

    A failed cast nulls only the affected value and is recorded in ``misfits`` as (field, value),
    where the field ``$`` is the record itself. ``json_text_col`` may hold the original JSON text.

    The variant is traversed once into the same structure with string leaves. It is read again
    only for the few values whose meaning depends on whether they were quoted.
    """
    value, raw = F.col(variant_col), F.col("_raw")
    root_node = _VariantPath(value, F.col(json_text_col))
    return (
        df.withColumn(
            "_raw", F.try_variant_get(value, "$", _to_string_leaf_schema(schema))
        )
        .withColumn("typed", _cast_to_schema(root_node, raw, schema))
        .withColumn(
            "misfits", _find_cast_errors(root_node, raw, F.col("typed"), schema)
        )
        .drop(variant_col, json_text_col, "_raw")
    )


@dataclass(frozen=True)
class _VariantPath:
    """A path into a variant, where each ``[]`` is a placeholder for an entry in ``indices``."""

    root: Column
    written: Column
    field: str = ""
    indices: tuple[Column, ...] = ()

    def member(self, name: str) -> _VariantPath:
        return replace(self, field=f"{self.field}.{name}".lstrip("."))

    def element(self, index: Column) -> _VariantPath:
        return replace(self, field=f"{self.field}[]", indices=(*self.indices, index))

    @property
    def path(self) -> str | Column:
        pattern = f"$.{self.field}".rstrip(".").replace("[]", "[%s]")
        return F.format_string(pattern, *self.indices) if self.indices else pattern


def _to_string_leaf_schema(schema: DataType) -> str:
    if isinstance(schema, StructType):
        fields_ddl = ", ".join(
            f"`{f.name}`: {_to_string_leaf_schema(f.dataType)}" for f in schema
        )
        return f"struct<{fields_ddl}>"
    if isinstance(schema, ArrayType):
        return f"array<{_to_string_leaf_schema(schema.elementType)}>"
    return "string"


def _cast_to_schema(node: _VariantPath, raw: Column, schema: DataType) -> Column:
    if isinstance(schema, StructType):
        return F.struct(
            *[
                _cast_to_schema(node.member(f.name), raw[f.name], f.dataType).alias(
                    f.name
                )
                for f in schema
            ]
        )
    if isinstance(schema, ArrayType):
        return F.transform(
            raw, lambda e, i: _cast_to_schema(node.element(i), e, schema.elementType)
        )
    convert = {
        StringType(): _cast_to_string,
        LongType(): _cast_to_bigint,
        DoubleType(): _cast_to_double,
    }[schema]
    converted = convert(raw, _variant_type_at(node.root, node.path))
    if schema != StringType() or node.indices:
        return converted
    # For duplicate keys, get_json_object returns the first value; the comparison rules it out.
    ordered_json = F.get_json_object(node.written, node.path)
    return F.when(
        F.to_json(F.try_parse_json(ordered_json)) == raw, ordered_json
    ).otherwise(converted)


def _find_cast_errors(
    node: _VariantPath, raw: Column, typed: Column, schema: DataType
) -> Column:
    no_errors = F.array().cast(_CAST_ERRORS_SCHEMA)

    def check_cast(converted: Column, text: Column) -> Column:
        error = F.struct(F.lit(node.field or "$").alias("field"), text.alias("value"))
        return F.when(converted.isNull() & text.isNotNull(), F.array(error)).otherwise(
            no_errors
        )

    if isinstance(schema, StructType):
        field_errors = [
            _find_cast_errors(
                node.member(f.name), raw[f.name], typed[f.name], f.dataType
            )
            for f in schema
            if f.dataType != StringType()
        ]
        return F.concat(
            check_cast(raw, extract_raw_text(node.root, node.path)), *field_errors
        )
    if isinstance(schema, ArrayType):
        element_errors = F.transform(
            raw,
            lambda e, i: _find_cast_errors(
                node.element(i), e, typed[i], schema.elementType
            ),
        )
        return F.coalesce(
            F.flatten(element_errors),
            check_cast(raw, extract_raw_text(node.root, node.path)),
        )
    return check_cast(typed, raw)


def _build_string_key_pattern(schema: StructType) -> str:
    names = "|".join(_get_string_keys(schema))
    return rf'"(?:{names})"\s*:\s*'


def _get_string_keys(schema: DataType) -> list[str]:
    """Return the names of all string fields in a schema, including nested ones."""
    if isinstance(schema, ArrayType):
        return _get_string_keys(schema.elementType)
    fields = schema if isinstance(schema, StructType) else ()
    top_level_keys = [field.name for field in fields if field.dataType == StringType()]
    return top_level_keys + [
        key for field in fields for key in _get_string_keys(field.dataType)
    ]


def _variant_type_at(value: Column, path: str | Column) -> Column:
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def _cast_to_string(raw: Column, kind: Column) -> Column:
    # A variant renders 18.0 as 18, so restore the fractional part.
    lost_fraction = raw.rlike(_SHORT_INTEGER_PATTERN) & kind.startswith("DECIMAL")
    return F.when(lost_fraction, F.concat(raw, F.lit(".0"))).otherwise(raw)


def _cast_to_bigint(raw: Column, kind: Column) -> Column:
    rounded = (
        _extract_numeric_text(raw, kind).try_cast("decimal(38,0)").try_cast("bigint")
    )
    return F.when(raw.rlike(_SHORT_INTEGER_PATTERN), raw.try_cast("bigint")).otherwise(
        rounded
    )


def _cast_to_double(raw: Column, kind: Column) -> Column:
    return finite_or_null(_extract_numeric_text(raw, kind).try_cast("double"))


def _extract_numeric_text(raw: Column, kind: Column) -> Column:
    return F.when(raw.rlike(_PLAIN_DECIMAL_PATTERN) | (kind == "DOUBLE"), raw)
