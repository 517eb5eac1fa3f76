"""Parse raw JSON values into typed records with per-field validation errors."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.rows import evaluate_once


@dataclass(frozen=True)
class Field:
    """Parsing and validation rules for one column of a record.

    Attributes:
        name: The output column name.
        raw: The JSON value as a variant; SQL null where the key is missing.
        read: Parser that returns the typed value, or null if the JSON value is invalid.
        default: Value used for a missing key. Without a default, the key is required.
        nullable: Whether a JSON null also uses the default instead of failing validation.
    """

    name: str
    raw: Column
    read: Callable[[Column], Column]
    default: Column | None = None
    nullable: bool = False


def parse_records(
    df: DataFrame, fields: Sequence[Field], body_error: Column
) -> DataFrame:
    """Add the parsed fields, `valid` and, for invalid rows, a `problems` array of (field, problem).

    A field error is 'missing', 'null' or 'malformed'. A non-null `body_error` is reported as the
    row's only error. All fields of an invalid row are null.
    """
    raw_struct = F.struct(*(field.raw.alias(field.name) for field in fields))
    typed_struct = F.struct(
        *(f.read(F.col(f"_raw.{f.name}")).alias(f.name) for f in fields)
    )
    parsed_df = evaluate_once(
        evaluate_once(df, "_raw", raw_struct), "_typed", typed_struct
    )

    field_errors = {field.name: _field_problem(field) for field in fields}
    body_error_structs = _to_problem_structs({"body": body_error})
    error_structs = F.when(
        body_error.isNull(), _to_problem_structs(field_errors)
    ).otherwise(body_error_structs)
    validated_df = parsed_df.withColumn(
        "valid", F.coalesce(body_error, *field_errors.values()).isNull()
    )
    is_valid = F.col("valid")
    errors = F.when(
        ~is_valid, F.filter(error_structs, lambda entry: entry["problem"].isNotNull())
    )
    value_columns = (
        F.when(is_valid, _value_or_default(field)).alias(field.name) for field in fields
    )
    return validated_df.select(
        *df.columns, is_valid, errors.alias("problems"), *value_columns
    )


def describe_problems() -> Column:
    """Format a record's `problems` as one line, such as 'title: null, tags: malformed'."""
    messages = F.transform(
        "problems", lambda p: F.concat_ws(": ", p["field"], p["problem"])
    )
    return F.array_join(messages, ", ")


def _to_problem_structs(field_errors: dict[str, Column]) -> Column:
    pairs = F.arrays_zip(F.lit(list(field_errors)), F.array(*field_errors.values()))
    return pairs.cast("array<struct<field: string, problem: string>>")


def _field_problem(field: Field) -> Column:
    if_missing = "'missing'" if field.default is None else "NULL"
    if_null = "NULL" if field.nullable else "'null'"
    return F.expr(f"""CASE
            WHEN _typed.{field.name} IS NOT NULL THEN NULL
            WHEN _raw.{field.name} IS NULL THEN {if_missing}
            WHEN is_variant_null(_raw.{field.name}) THEN {if_null}
            ELSE 'malformed'
        END""")


def _value_or_default(field: Field) -> Column:
    typed_value = F.col(f"_typed.{field.name}")
    return (
        typed_value if field.default is None else F.coalesce(typed_value, field.default)
    )
