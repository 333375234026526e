"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.evaluation import evaluate_once


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, evaluate_once(struct_expr))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a join key from the id and text hash that works even with null or duplicate ids."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def join_by_key(
    docs: DataFrame, key: Column, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``results``, which must be unique by ``row_key``, as a single struct column.

    Returns the joined DataFrame and the name of that column.
    """
    result_col = temp_column_name()
    result_structs = results.select(F.struct("*").alias(result_col))
    return (
        docs.join(result_structs, key == F.col(result_col)["row_key"], "left"),
        result_col,
    )
