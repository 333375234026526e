"""Strict JSON parsing and typed field extraction.

Spark's JSON functions ignore text after the first value and coerce ``"12"`` to 12. Both are unsafe
for telemetry: malformed lines must be detected, and a string gauge must not be read as a number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.evaluation import evaluate_once

# Randomly generated to avoid collisions with input data.
_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_parsed_json(
    df: DataFrame, input_col: str, output_col: str = "document"
) -> DataFrame:
    """Add ``input_col`` parsed as a variant; null unless it is exactly one complete JSON object."""
    # The sentinel is the array's second element only if nothing follows the first JSON value.
    wrapped = F.concat(F.lit("["), input_col, F.lit(f',"{_END_SENTINEL}"]'))
    values = F.from_json(wrapped, "array<variant>", _STRICT_JSON_OPTIONS)
    parsed = F.when(F.rlike(input_col, F.lit(r"^\s*\{")), values)
    document = F.when(
        F.get(output_col, 1).try_cast("string") == _END_SENTINEL, F.get(output_col, 0)
    )
    return df.withColumn(output_col, evaluate_once(parsed)).withColumn(
        output_col, evaluate_once(document)
    )


def _type_at(document: Column | str, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(document, path, "variant"))


def _typed_value_at(document: Column | str, path: str, sql_type: str) -> Column:
    return F.when(
        _type_at(document, path) == sql_type,
        F.try_variant_get(document, path, sql_type),
    )


def is_missing(document: Column | str, path: str) -> Column:
    """Check whether the value at ``path`` is absent or a JSON null."""
    return F.coalesce(_type_at(document, path) == "VOID", F.lit(True))


def string_at(document: Column | str, path: str) -> Column:
    """Extract the string at ``path``; null if missing or of another type."""
    return _typed_value_at(document, path, "STRING")


def integer_at(document: Column | str, path: str) -> Column:
    """Extract the 64-bit integer at ``path``; null if missing or of another type."""
    return _typed_value_at(document, path, "BIGINT")


def boolean_at(document: Column | str, path: str) -> Column:
    """Extract the boolean at ``path``; null if missing or of another type."""
    return _typed_value_at(document, path, "BOOLEAN")


def number_at(document: Column | str, path: str) -> Column:
    """Extract the number at ``path`` as a double; null if missing or of another type."""
    needs_coercion = _type_at(document, path).isin("STRING", "BOOLEAN")
    return F.when(~needs_coercion, F.try_variant_get(document, path, "double"))


def members_at(document: Column | str, path: str) -> Column:
    """Extract the object at ``path`` as a map of variants; null if missing or of another type."""
    return F.try_variant_get(document, path, "map<string,variant>")


def elements_at(document: Column | str, path: str) -> Column:
    """Extract the array at ``path`` as variants; empty if missing or of another type."""
    return F.coalesce(F.try_variant_get(document, path, "array<variant>"), F.array())
