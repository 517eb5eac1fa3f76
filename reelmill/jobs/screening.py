"""Validate log records and identify those to quarantine, parsing each log only once."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.rows import require_no_violations
from reelmill.operators.validation import describe_problems
from reelmill.session import checkpoint
from reelmill.sources.corpus import to_quarantine_rows
from reelmill.sources.schemas import TableSpec


class ValidationResult(NamedTuple):
    """All parsed `rows` without their raw bodies, plus quarantine entries for `rejected` rows."""

    rows: DataFrame
    rejected: DataFrame


def validate_rows(
    parsed: DataFrame, source: TableSpec, error: Column, strict: bool = False
) -> ValidationResult:
    """Checkpoint parsed rows to avoid reparsing, and reject those with a non-null `error`.

    Raises:
        DataError: If `strict` is set and any row has an error.
    """
    rejected_body = F.when(F.col("_fault").isNotNull(), F.col("body"))
    validated = checkpoint(
        parsed.withColumn("_fault", error).withColumn("body", rejected_body)
    )
    rejected = to_quarantine_rows(validated, source, F.col("_fault"))
    return ValidationResult(
        validated.drop("_fault", "body"), fail_if_strict(rejected, strict)
    )


def fail_if_strict(rejected: DataFrame, strict: bool) -> DataFrame:
    """Return quarantine entries unchanged, or raise `DataError` in strict mode if there are any."""
    if strict:
        require_no_violations(rejected.drop("body"), "strict mode refuses bad records")
    return rejected


def payload_error() -> Column:
    """Return the validation error for a parsed channel or video payload, or null if none."""
    return F.when(~F.col("valid"), describe_problems())


def speech_result_error() -> Column:
    """Return the validation error for a parsed speech result, or null if none."""
    return F.when(~F.col("valid"), "invalid")
