"""Parse streaming query progress events from JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.evaluation import evaluate_once
from fleetmetrics.functions.json_values import (
    integer_at,
    number_at,
    string_at,
    with_parsed_json,
)
from fleetmetrics.functions.times import parse_utc_time
from fleetmetrics.operators.progress import PHASES

EVENT_COLUMNS = (
    "ts",
    "query_id",
    "run_id",
    "query_name",
    "batch_id",
    "num_input_rows",
    "input_rows_per_second",
    "processed_rows_per_second",
    *PHASES,
)

# Maps each rate column to its JSON field.
RATES = {
    "input_rows_per_second": "inputRowsPerSecond",
    "processed_rows_per_second": "processedRowsPerSecond",
}


def common_event_columns(document: str, root_path: str) -> dict[str, Column]:
    """Return the columns shared by all JSON event formats: everything but row counts and rates."""
    durations = {
        column: integer_at(document, f"{root_path}.durationMs.{phase}")
        for column, phase in PHASES.items()
    }
    return {
        "ts": parse_utc_time(string_at(document, f"{root_path}.timestamp")),
        "query_id": string_at(document, f"{root_path}.id"),
        "run_id": string_at(document, f"{root_path}.runId"),
        "query_name": string_at(document, f"{root_path}.name"),
        "batch_id": integer_at(document, f"{root_path}.batchId"),
        **durations,
    }


def rate_at(document: Column | str, json_field: str) -> Column:
    """Extract a rate, defaulting to NaN because JSON numbers cannot represent non-finite values."""
    return F.coalesce(number_at(document, f"$.{json_field}"), F.lit(float("nan")))


def parse_progress(lines: DataFrame, text_column: str = "line_text") -> DataFrame:
    """Add `EVENT_COLUMNS`, ``valid`` and ``reason`` to a batch or streaming DataFrame.

    Invalid rows have a rejection reason and null event columns.
    """
    event_fields = {
        **common_event_columns("document", "$"),
        "num_input_rows": integer_at("document", "$.numInputRows"),
        **{
            column: rate_at("document", json_field)
            for column, json_field in RATES.items()
        },
    }
    event = F.struct(*(event_fields[column].alias(column) for column in EVENT_COLUMNS))
    reason = F.expr(f"""CASE
            WHEN coalesce(trim({text_column}), '') = '' THEN 'blank'
            WHEN document IS NULL THEN 'not_a_json_object'
            WHEN event.query_id IS NULL OR event.run_id IS NULL THEN 'missing_id'
            WHEN event.ts IS NULL THEN 'bad_timestamp'
            WHEN coalesce(event.num_input_rows, -1) < 0 THEN 'bad_row_count'
        END""")
    return (
        with_parsed_json(lines, text_column)
        .withColumn("event", evaluate_once(event))
        .withColumn("reason", evaluate_once(reason))
        .selectExpr(
            *lines.columns,
            "reason",
            "reason IS NULL AS valid",
            *(
                f"IF(reason IS NULL, event.{column}, NULL) AS {column}"
                for column in EVENT_COLUMNS
            ),
        )
    )


def parse_progress_lines(lines: DataFrame) -> DataFrame:
    """Apply `parse_progress`, retaining ``line_text`` only on invalid rows for quarantine."""
    return parse_progress(lines).withColumn(
        "line_text", F.expr("IF(valid, NULL, line_text)")
    )


def get_malformed_progress_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the invalid rows from `parse_progress_lines` with their raw text and reason."""
    return parsed_lines.filter("NOT valid").select(
        "reporter_id", "seq", "reason", "line_text"
    )
