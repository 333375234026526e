"""Skew-resistant window operations over ordered rows.

A window partitioned by reporter would send all rows of a hot key to a single task. These operators
split each key's rows into slices, a few minutes long by default. Windows run within each slice, and
only a fixed-size partial aggregate per slice goes through a window over the whole key. The results
are identical to those of a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetmetrics.functions.times import period_number

# Shorter slices spread a hot key over more tasks; longer ones produce fewer partial aggregates.
SLICE_SECONDS_SETTING = "spark.fleetmetrics.sliceSeconds"
_DEFAULT_SLICE_SECONDS = 300

_SLICE_COLUMN = "_slice"
_CARRY_IN_COLUMN = "_opening"


@dataclass(frozen=True)
class Timeline:
    """A sliced window spec, partitioned by ``keys`` and sorted by the non-null ``order`` columns.

    ``slice_number`` must be non-decreasing in ``order``. If omitted, slices are time buckets of the
    first order column, which must be a timestamp. ``backwards`` sorts in descending order.
    """

    keys: Sequence[str]
    order: Sequence[str] = ("ts", "seq")
    slice_number: Column | None = None
    backwards: bool = False

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice number column."""
        if self.slice_number is not None:
            return df.withColumn(_SLICE_COLUMN, self.slice_number)
        seconds = df.sparkSession.conf.get(
            SLICE_SECONDS_SETTING, str(_DEFAULT_SLICE_SECONDS)
        )
        return df.withColumn(_SLICE_COLUMN, period_number(self.order[0], int(seconds)))

    def window(self, partition_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Return a window over the keys and ``partition_cols`` in timeline order, nulls first."""
        direction = F.desc_nulls_first if self.backwards else F.asc_nulls_first
        return Window.partitionBy(*self.keys, *partition_cols).orderBy(
            *map(direction, order)
        )

    def inside_slice(self) -> WindowSpec:
        """Return the window over one slice's rows. Its carry-in row, if any, sorts first."""
        return self.window([_SLICE_COLUMN], self.order)

    def across_slices(self) -> WindowSpec:
        """Return the window over one key's per-slice aggregates."""
        return self.window([], [_SLICE_COLUMN])


class RunningAggregate(NamedTuple):
    """An input expression, its window function, and the equivalent aggregate for unsorted rows."""

    value: Column
    accumulate: Callable[[str], Column]
    summarize: Callable[[str, Timeline], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum."""
    return RunningAggregate(value, F.sum, lambda name, _: F.sum(name))


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate(value, F.max, lambda name, _: F.max(name))


def lowest(value: Column) -> RunningAggregate:
    """Define a running minimum."""
    return RunningAggregate(value, F.min, lambda name, _: F.min(name))


def running_last(value: Column) -> RunningAggregate:
    """Define a forward fill of the last non-null value."""

    def summarize(name: str, timeline: Timeline) -> Column:
        agg_fn = F.min_by if timeline.backwards else F.max_by
        return agg_fn(name, F.when(F.isnotnull(name), F.struct(*timeline.order)))

    return RunningAggregate(
        value, lambda name: F.last(name, ignorenulls=True), summarize
    )


def _apply_window_with_carry_in(
    sliced: DataFrame, carry_in: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Evaluate window ``columns``, seeding each slice with carry-in state from earlier slices."""
    return (
        sliced.unionByName(
            carry_in.withColumn(_CARRY_IN_COLUMN, F.lit(True)), allowMissingColumns=True
        )
        .withColumns(dict(columns))
        .filter(F.isnull(_CARRY_IN_COLUMN))
        .drop(_CARRY_IN_COLUMN, _SLICE_COLUMN)
    )


def with_running_values(
    df: DataFrame,
    timeline: Timeline,
    aggs: Mapping[str, RunningAggregate],
    *,
    include_current: bool = True,
    final: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a column for each running aggregate, computed per key up to the current row.

    ``final`` maps extra column names to entries of ``aggs`` to evaluate over all the key's rows.
    ``df`` is read twice, so materialize it first if it is expensive and does not end in a shuffle.
    """
    final = final or {}
    sliced = timeline.sliced(df).withColumns(
        {name: agg.value for name, agg in aggs.items()}
    )
    partial_aggs = sliced.groupBy(*timeline.keys, _SLICE_COLUMN).agg(
        *(agg.summarize(name, timeline).alias(name) for name, agg in aggs.items())
    )
    key_window = timeline.across_slices()
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_in = partial_aggs.select(
        *timeline.keys,
        _SLICE_COLUMN,
        *(
            agg.accumulate(name).over(preceding_window).alias(name)
            for name, agg in aggs.items()
        ),
        *(
            aggs[src].accumulate(src).over(full_window).alias(name)
            for name, src in final.items()
        ),
    )
    frame_end = Window.currentRow if include_current else -1
    running_window = timeline.inside_slice().rowsBetween(
        Window.unboundedPreceding, frame_end
    )
    columns = {
        name: agg.accumulate(name).over(running_window) for name, agg in aggs.items()
    }
    columns.update({name: F.first(name).over(running_window) for name in final})
    return _apply_window_with_carry_in(sliced, carry_in, columns)


def with_previous(df: DataFrame, timeline: Timeline, *columns: str) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` lagged by one row; null for a key's first row."""
    return with_running_values(
        df,
        timeline,
        {"previous": running_last(F.struct(*columns))},
        include_current=False,
    )


def with_history(
    df: DataFrame, timeline: Timeline, value_col: str, length: int
) -> DataFrame:
    """Add ``history``: non-null ``value_col`` of up to ``length`` preceding rows, oldest first."""

    def take_last(values: Column) -> Column:
        return F.reverse(F.slice(F.reverse(values), 1, length))

    sliced = timeline.sliced(df)
    slice_window = timeline.inside_slice()
    tails = sliced.select(
        *timeline.keys,
        _SLICE_COLUMN,
        F.collect_list(value_col)
        .over(slice_window.rowsBetween(1 - length, 0))
        .alias("history"),
        F.isnull(F.lead(_SLICE_COLUMN).over(slice_window)).alias("is_last"),
    ).filter("is_last")
    # Every slice has at least one row, so a lookback of `length` slices is enough.
    prev_tails = F.collect_list("history").over(
        timeline.across_slices().rowsBetween(-length, -1)
    )
    carry_in = tails.select(
        *timeline.keys, _SLICE_COLUMN, take_last(F.flatten(prev_tails)).alias("history")
    )
    prev_values = F.first("history").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_values = F.collect_list(value_col).over(slice_window.rowsBetween(-length, -1))
    return _apply_window_with_carry_in(
        sliced, carry_in, {"history": take_last(F.concat(prev_values, slice_values))}
    )


def aggregate_consecutive_runs(
    df: DataFrame,
    timeline: Timeline,
    state_col: str,
    sums: Sequence[str] = (),
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of rows with equal non-null ``state_col`` (gaps and islands).

    The output has the keys, the state, ``length``, the sum of each ``sums`` column, the maximum of
    each ``peaks`` column, and four structs of the order columns: the run's ``first`` and ``last``
    rows, and the rows immediately ``before`` and ``after`` it (null if there is none).
    """
    if timeline.backwards:
        raise ValueError("stretches are found walking forwards")

    def merge_adjacent_runs(runs: DataFrame, order: Sequence[str]) -> DataFrame:
        """Merge adjacent same-state runs in a slice. A non-null ``before`` starts a new run."""
        window = timeline.window([_SLICE_COLUMN], order)
        is_same_run = F.isnull("before") & F.lag(state_col).over(window).eqNullSafe(
            F.col(state_col)
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            runs.withColumns(
                {
                    "starts": ~is_same_run,
                    "before": F.coalesce("before", F.lag("last").over(window)),
                    "after": F.coalesce("after", F.lead("first").over(window)),
                }
            )
            .withColumn("stretch_no", F.count_if("starts").over(running_window))
            .groupBy(*timeline.keys, _SLICE_COLUMN, "stretch_no", state_col)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.min_by("before", "first").alias("before"),
                F.max_by("after", "last").alias("after"),
                *(F.sum(name).alias(name) for name in ("length", *sums)),
                *(F.max(name).alias(name) for name in peaks),
            )
            .drop("stretch_no")
        )

    sort_key = F.struct(*timeline.order)
    typed_null = F.when(F.lit(False), sort_key)
    bounds = {
        "first": sort_key,
        "last": sort_key,
        "before": typed_null,
        "after": typed_null,
    }
    single_row_runs = timeline.sliced(df).withColumns({**bounds, "length": F.lit(1)})
    # Only a slice's first and last runs can cross its boundaries; merge those in a null slice.
    partial_runs = merge_adjacent_runs(single_row_runs, timeline.order).withColumn(
        _SLICE_COLUMN,
        F.expr(f"IF(before IS NULL OR after IS NULL, NULL, {_SLICE_COLUMN})"),
    )
    return merge_adjacent_runs(partial_runs, ["first"]).drop(_SLICE_COLUMN)


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Left as-of join each row to its key's latest ``value_col`` at or before its ``ts``.

    ``value_col`` is a struct column of ``right`` whose first field is ``ts``; ties resolve to the
    greatest struct. Rows with no match within the tolerance get null. Right rows near the end of a
    slice are replicated into the next, so no per-slice aggregates are needed.
    """
    slice_seconds = max(10 * tolerance_seconds, 1)
    right_ts = F.col(f"{value_col}.ts")
    expiry_ts = F.timestamp_seconds(F.unix_seconds(right_ts) + tolerance_seconds)
    slice_ids = F.sequence(
        period_number(right_ts, slice_seconds), period_number(expiry_ts, slice_seconds)
    )
    replicated = right.select(
        *keys, right_ts, value_col, F.explode(slice_ids).alias(_SLICE_COLUMN)
    )
    running_window = (
        Window.partitionBy(*keys, _SLICE_COLUMN)
        .orderBy("ts", F.isnull(_CARRY_IN_COLUMN))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sliced = left.withColumn(_SLICE_COLUMN, period_number("ts", slice_seconds))
    within_tolerance = F.expr(
        f"unix_micros(ts) - unix_micros({value_col}.ts) <= {tolerance_seconds} * 1000000L"
    )
    return _apply_window_with_carry_in(
        sliced, replicated, {value_col: F.max(value_col).over(running_window)}
    ).withColumn(value_col, F.when(within_tolerance, F.col(value_col)))
