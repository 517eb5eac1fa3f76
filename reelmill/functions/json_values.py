"""Strict JSON parsing.

Spark's typed JSON reader coerces numbers in string fields to strings and cannot distinguish a
missing key from a null, so declared keys are parsed as variants first. Each `as_*` function then
returns the typed value, or null on a JSON type mismatch.
"""

import json
import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.scalars import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_ENVELOPE_SENTINEL = secrets.token_hex(8)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def object_schema(keys: Sequence[str]) -> str:
    """Build a DDL struct schema that reads `keys` as variants and ignores other keys."""
    return "struct<" + ", ".join(f"`{key}`: variant" for key in keys) + ">"


def parse_json(text: Column, keys: Sequence[str] = ()) -> Column:
    """Parse `text` as exactly one JSON value, or as an object with `keys`; return null if invalid.

    Spark stops parsing after the first value, so the text is wrapped in an envelope between two
    random sentinels. Trailing content, or input that closes the envelope, displaces a sentinel.
    """
    sentinel = json.dumps({keys[0]: _ENVELOPE_SENTINEL} if keys else _ENVELOPE_SENTINEL)
    envelope = F.concat(
        F.lit(f'{{"values":[{sentinel},'), text, F.lit(f",{sentinel}]}}")
    )
    schema = (
        f"`values` array<{object_schema(keys) if keys else 'variant'}>, corrupt string"
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (F.size(parsed["values"]) == 3)
        for boundary in (F.get(parsed["values"], 0), F.get(parsed["values"], 2)):
            is_valid &= (
                as_string(boundary[keys[0]] if keys else boundary) == _ENVELOPE_SENTINEL
            )
        return F.when(is_valid, parsed["values"][1])

    return let(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap)


def get_path(value: Column, path: str) -> Column:
    """Return the variant at a path such as '.snippet.title', or null."""
    return F.try_variant_get(value, f"${path}", "variant")


def json_type(value: Column) -> Column:
    """Return the JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    type_prefix = F.schema_of_variant(value).substr(1, 4)
    names = {
        "VOID": "null",
        "BOOL": "boolean",
        "STRI": "string",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_map = F.create_map(*(F.lit(text) for pair in names.items() for text in pair))
    return F.coalesce(type_map[type_prefix], F.lit("number"))


def as_string(value: Column) -> Column:
    """Extract a JSON string. Any variant casts to string, but only strings cast to binary."""
    return _try_cast(value, "binary").cast("string")


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", _try_cast(value, "boolean"))


def as_double(value: Column) -> Column:
    """Extract any JSON number as a double."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
        _try_cast(value, "double"),
    )


def as_long(value: Column) -> Column:
    """Extract an integral JSON number (including 12.0) that fits in 64 bits."""
    dtype = F.schema_of_variant(value)
    long_value = _try_cast(value, "bigint")
    double_value = _try_cast(value, "double")
    is_exact = (
        (dtype == "DOUBLE")
        & (long_value == double_value)
        & (F.abs(double_value) < 2.0**63)
    )
    return F.when((dtype == "BIGINT") | dtype.endswith(",0)") | is_exact, long_value)


def as_count(value: Column) -> Column:
    """Extract a 64-bit integer from an integral number or a string of digits."""
    digits = F.regexp_substr(_try_cast(value, "string"), F.lit(r"\A[0-9]+\z"))
    return F.coalesce(digits.try_cast("bigint"), as_long(value))


def as_compact_date(value: Column) -> Column:
    """Parse a valid date from a 'yyyyMMdd' string."""
    return F.try_to_date(_extract_match(value, r"\A(?!0000)[0-9]{8}\z"), "yyyyMMdd")


def as_timestamp(value: Column) -> Column:
    """Parse a valid ISO 8601 timestamp that includes a time zone."""
    return _extract_match(value, _ISO_TIMESTAMP_PATTERN).try_cast("timestamp")


def as_string_array(value: Column) -> Column:
    """Extract an array of strings, or null if any element is null."""
    is_string_array = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    strings = F.when(is_string_array, _try_cast(value, "array<string>"))
    return let(strings, lambda arr: F.when(F.forall(arr, F.isnotnull), arr))


def as_array(value: Column, element_type: str = "variant") -> Column:
    """Extract a JSON array. Elements that do not match `element_type` become null."""
    return _try_cast(value, f"array<{element_type}>")


def _try_cast(value: Column, spark_type: str) -> Column:
    return F.try_variant_get(value, "$", spark_type)


def _extract_match(value: Column, pattern: str) -> Column:
    return F.regexp_substr(as_string(value), F.lit(pattern))
