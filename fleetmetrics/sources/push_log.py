"""Parse logged Pushgateway requests into labels and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.addresses import (
    GROUPING_KEY,
    label_pairs,
    is_valid_url,
    url_parts,
)
from fleetmetrics.functions.evaluation import evaluate_once
from fleetmetrics.functions.numbers import DECIMAL_PATTERN
from fleetmetrics.operators.reports import PUSHED_SAMPLE_COLUMNS
from fleetmetrics.session import task_count

# Payloads grow about 20x when exploded into lines, because each line repeats its push's labels.
PAYLOAD_BYTES_PER_TASK = 4 * 2**20

# Patterns for the three line types in a payload.
_HELP_LINE = r"(?s)^# HELP ([^ ]+) (.*)"
_TYPE_LINE = r"^# TYPE ([^ ]+) ([^ ]+)\z"
_SAMPLE_LINE = (
    rf"(?s)^[a-zA-Z_:][\w:]*+(?:\{{.*\}})? (?:{DECIMAL_PATTERN}|NaN|[+-]Inf)\z"
)

# Extract the name and labels from a line already known to be a sample.
_SAMPLE_NAME = "substring_index(substring_index(line, ' ', 1), '{', 1)"
_SAMPLE_LABELS = r"(?s)\{(.*?),?\} [^ ]+\z"


def with_targets(pushes: DataFrame) -> DataFrame:
    """Add ``url_ok``, ``accepted`` and the `GROUPING_KEY` columns (null for an invalid URL)."""
    has_valid_url = F.col("url_ok")
    key_columns = {
        name: F.when(has_valid_url, part)
        for name, part in url_parts("url", "pairs").items()
    }
    is_accepted = F.expr("url_ok AND coalesce(http_status, 0) BETWEEN 200 AND 299")
    return (
        pushes.withColumn("pairs", evaluate_once(label_pairs("url")))
        .withColumn("url_ok", evaluate_once(is_valid_url("url", "pairs")))
        .withColumns({"accepted": is_accepted, **key_columns})
        .drop("pairs")
    )


def push_targets(push_log: DataFrame) -> DataFrame:
    """Return distinct pushes with their status and grouping key, without reading payloads."""
    pushes = push_log.select("push_id", "ts", "url", "http_status").distinct()
    return with_targets(pushes).select(
        "push_id", "ts", "url_ok", "accepted", *GROUPING_KEY, "http_status"
    )


def distinct_pushes(push_log: DataFrame) -> DataFrame:
    """Deduplicate pushes, partitioning by ``push_id`` so `parse_pushed_samples` needs no shuffle.

    The total payload size is computed eagerly to keep the data per task bounded as the log grows.
    """
    (payload_bytes,) = push_log.selectExpr(
        "coalesce(sum(octet_length(payload)), 0)"
    ).first()
    num_partitions = task_count(
        push_log.sparkSession, payload_bytes, PAYLOAD_BYTES_PER_TASK
    )
    return push_log.repartition(num_partitions, "push_id").dropDuplicates(["push_id"])


def _forward_fill(value: Column, *partition_columns: str) -> Column:
    """Forward-fill nulls in line order. Each window partition spans at most one payload."""
    window = Window.partitionBy("push_id", *partition_columns).orderBy("position")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(running_window)


def _with_family_metadata(lines: DataFrame) -> DataFrame:
    """Add the family and type from the preceding ``# TYPE``, and that family's latest help text."""
    line = F.col("line")
    is_help, is_type = line.startswith("# HELP "), line.startswith("# TYPE ")
    declared_family = F.substring_index(
        F.substring_index("declaration", " ", 3), " ", -1
    )
    declared_type = F.substring_index("declaration", " ", -1)
    family = F.when(is_help, F.regexp_extract(line, _HELP_LINE, 1)).otherwise(
        F.coalesce(declared_family, F.expr(_SAMPLE_NAME))
    )
    help_text = F.when(is_help, F.regexp_extract(line, _HELP_LINE, 2))
    return (
        lines.withColumn(
            "declaration", _forward_fill(F.when(line.rlike(_TYPE_LINE), line))
        )
        .filter(~is_type)
        .withColumn("family", family)
        .withColumn("help_text", _forward_fill(help_text, "family"))
        .withColumn("metric_type", F.coalesce(declared_type, F.lit("untyped")))
    )


def parse_pushed_samples(pushes: DataFrame) -> DataFrame:
    """Explode the ``payload`` of deduplicated pushes into one row per sample line.

    Text after the last newline is treated as truncated and ignored.
    """
    push_columns = [column for column in pushes.columns if column != "payload"]
    complete_lines = r"slice(split(payload, '\n'), 1, regexp_count(payload, '\n'))"
    lines = pushes.selectExpr(
        *push_columns, f"posexplode({complete_lines}) AS (position, line)"
    )
    return (
        _with_family_metadata(lines)
        .filter(F.col("line").rlike(_SAMPLE_LINE))
        .withColumns(
            {
                "line_no": F.col("position") + 1,
                "sample_name": F.expr(_SAMPLE_NAME),
                "label_text": F.regexp_extract("line", _SAMPLE_LABELS, 1),
                "sample_value": F.substring_index("line", " ", -1).try_cast("double"),
            }
        )
        .select(*push_columns, "line_no", *PUSHED_SAMPLE_COLUMNS)
    )


def accepted_samples(push_log: DataFrame) -> DataFrame:
    """Return samples from accepted pushes with their grouping key, push ID and timestamp."""
    accepted_pushes = with_targets(distinct_pushes(push_log)).filter("accepted")
    samples = parse_pushed_samples(
        accepted_pushes.select(*GROUPING_KEY, "push_id", "ts", "payload")
    )
    return samples.select(
        *GROUPING_KEY, *PUSHED_SAMPLE_COLUMNS, "push_id", "ts", "line_no"
    )
