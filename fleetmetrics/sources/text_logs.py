"""Extract progress events logged as multiline JSON from text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.operators.timelines import Timeline, running_last, with_running_values
from fleetmetrics.sources.progress_json import parse_progress
from fleetmetrics.storage.scratch import materialize

# The timestamp that starts a log entry, and the message Spark logs before a progress document.
_TIMESTAMP_PATTERN = r"^\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}\]"
_PROGRESS_MARKER = "Streaming query made progress: "

_BLANK_LINE = r"^[ \t\r\n]*\z"
_JSON_LINE = (
    r'^(?:[\s{}\[\],:]|"(?:[^"\\]++|\\.)*+"|-?\d[\d.eE+-]*+|true|false|null)*+\z'
)
_LINES_PER_SLICE = 10_000

ENTRY_KEY = ("reporter_id", "first_line")


def progress_entry_lines(lines: DataFrame) -> DataFrame:
    """Materialize distinct progress entry lines with their `ENTRY_KEY` and JSON ``part``."""
    text = F.col("line_text")
    entry_header = F.struct(
        F.col("line_no").alias("first_line"),
        text.contains(_PROGRESS_MARKER).alias("is_progress"),
    )
    timeline = Timeline(
        ["reporter_id"], ["line_no"], F.floor(F.col("line_no") / _LINES_PER_SLICE)
    )
    after_marker = F.substr(
        text, F.instr(text, _PROGRESS_MARKER) + len(_PROGRESS_MARKER)
    )
    fragment = F.when(F.expr("line_no = entry.first_line"), after_marker).otherwise(
        text
    )
    return materialize(
        with_running_values(
            lines.distinct(),
            timeline,
            {
                "entry": running_last(
                    F.when(text.rlike(_TIMESTAMP_PATTERN), entry_header)
                )
            },
        )
        .filter("entry.is_progress")
        .select("reporter_id", "entry.first_line", "line_no", fragment.alias("part"))
    )


def parse_progress_entries(entry_lines: DataFrame) -> DataFrame:
    """Parse the output of `progress_entry_lines` into one row per log entry.

    Each row has the entry's ``line_no``, ``line_count`` and event columns.

    JSON tokens cannot span lines, so an entry with a non-JSON line or no final closing brace is
    rejected before its lines are concatenated. This avoids collecting large volumes of stack
    traces into a single row.
    """
    fragment = F.col("part")
    last_fragment = F.max_by(
        fragment, F.when(~fragment.rlike(_BLANK_LINE), F.col("line_no"))
    )
    entries = materialize(
        entry_lines.groupBy(*ENTRY_KEY).agg(
            F.count("*").alias("line_count"),
            (
                F.bool_and(fragment.rlike(_JSON_LINE)) & last_fragment.rlike(r"\}\s*\z")
            ).alias("looks_whole"),
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "part")))
    entry_texts = (
        join_lookup_table(
            entry_lines,
            entries.filter("looks_whole").select(*ENTRY_KEY),
            ENTRY_KEY,
            "semi",
        )
        .groupBy(*ENTRY_KEY)
        .agg(F.array_join(sorted_lines["part"], "\n").alias("entry_text"))
    )
    return (
        parse_progress(entries.join(entry_texts, list(ENTRY_KEY), "left"), "entry_text")
        .withColumn(
            "reason", F.expr("IF(NOT looks_whole, 'not_a_json_object', reason)")
        )
        .withColumnRenamed("first_line", "line_no")
        .drop("looks_whole", "entry_text")
    )
