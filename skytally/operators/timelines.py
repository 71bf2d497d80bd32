"""Lag, lead and sessionization for timelines: time series with at most one row per key and second.

No window here processes a key's full history. Each is partitioned by key and UTC day, which caps it at 86,400 rows
even for skewed keys. Days are linked using only the few rows at their boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.functions.clock import DAY_S, epoch_period_index, seconds_between
from skytally.operators.skew import maybe_repartition

# Kept in the output of with_previous_within_gap so that a downstream step on the same keys avoids a shuffle.
DAY_COLUMN = "timeline_day"

# An (aggregate function, input column) pair. Re-aggregating partial results must give the same result.
Measure = tuple[Callable[[Column], Column], Column]


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``prev_<name>`` for ``time_col`` and ``columns`` from the key's previous row, regardless of the time gap."""
    lag_columns = [time_col, *columns]

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return {f"prev_{name}": F.lag(name).over(window) for name in lag_columns}

    day_window = Window.partitionBy(*keys, DAY_COLUMN).orderBy(time_col)
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    boundary_flags = {
        "opens_day": F.lag(time_col).over(day_window).isNull(),
        "closes_day": F.lead(time_col).over(day_window).isNull(),
    }
    flagged = df.withColumn(
        DAY_COLUMN, epoch_period_index(time_col, DAY_S)
    ).withColumns(build_lags(day_window) | boundary_flags)
    boundary_rows = flagged.filter(
        F.col("opens_day") | F.col("closes_day")
    ).withColumns(build_lags(key_window))
    return (
        flagged.filter(~F.col("opens_day"))
        .union(boundary_rows.filter("opens_day"))
        .drop(DAY_COLUMN, *boundary_flags)
    )


def with_previous_within_gap(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    max_gap_s: int,
    tasks: int | None = None,
) -> DataFrame:
    """Like :func:`with_previous`, but null if the previous row is more than ``max_gap_s`` earlier.

    Each day's last rows are replicated into the next day, so one shuffle (into ``tasks`` partitions, if set) is enough.
    """
    day_window = Window.partitionBy(*keys, DAY_COLUMN).orderBy(time_col)
    within_gap = (
        seconds_between(F.lag(time_col).over(day_window), time_col) <= max_gap_s
    )
    lags = {
        f"prev_{name}": F.when(within_gap, F.lag(name).over(day_window))
        for name in [time_col, *columns]
    }
    replicated = maybe_repartition(
        replicate_across_days(df, time_col, 0, max_gap_s), tasks, *keys, DAY_COLUMN
    )
    return drop_day_replicas(replicated.withColumns(lags), time_col)


def with_next_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    condition: Column,
    max_wait_s: int,
) -> DataFrame:
    """Add ``next_time``, the time of the key's next row matching ``condition``, if it is within ``max_wait_s``."""
    descending_window = Window.partitionBy(*keys, DAY_COLUMN).orderBy(F.desc(time_col))
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    next_match_time = F.min(F.when(condition, F.col(time_col))).over(lookahead_window)
    next_time = F.when(
        seconds_between(time_col, next_match_time) <= max_wait_s, next_match_time
    )
    return drop_day_replicas(
        replicate_across_days(df, time_col, -max_wait_s, 0).withColumn(
            "next_time", next_time
        ),
        time_col,
    ).drop(DAY_COLUMN)


def replicate_across_days(
    df: DataFrame, time_col: str, from_s: int, to_s: int
) -> DataFrame:
    """Replicate each row into every day that overlaps the range ``time_col + from_s`` to ``time_col + to_s``."""
    first_day, last_day = (
        F.floor((F.unix_seconds(time_col) + offset_s) / DAY_S)
        for offset_s in (from_s, to_s)
    )
    return df.withColumn(DAY_COLUMN, F.explode(F.sequence(first_day, last_day)))


def drop_day_replicas(df: DataFrame, time_col: str) -> DataFrame:
    """Undo :func:`replicate_across_days` by keeping only the copy whose day matches ``time_col``."""
    return df.filter(F.col(DAY_COLUMN) == epoch_period_index(time_col, DAY_S))


def session_gap_cutoff(time_col: str, max_gap_s: int) -> Column:
    """Return the ``gap_cutoff`` that splits sessions at gaps longer than ``max_gap_s``."""
    return F.timestamp_seconds(F.unix_seconds(time_col) - max_gap_s)


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_cutoff: Column,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return one row per session with the keys, ``start_time``, ``end_time`` and the measures.

    A row continues the current session if the key's previous row is at or after ``gap_cutoff``.
    Partial sessions are aggregated per day first. Only a day's first and last partial sessions can extend into
    another day, so the cross-day window receives at most two rows per key and day.
    """
    _, partials = _daily_partial_sessions(df, keys, time_col, gap_cutoff, measures)
    aggregates = [
        expr.alias(name) for name, expr in _session_aggregates(measures).items()
    ]
    return (
        partials.groupBy(*keys, "inner_day", "session")
        .agg(*aggregates)
        .drop("inner_day", "session")
    )


def with_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_cutoff: Column,
    measures: Mapping[str, Measure],
    running: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add the session's ``start_time``, ``end_time`` and measures to each row; see :func:`sessionize`.

    Measures named in ``running`` must be sums. Each also gets a running total, ``<name>_so_far``, including this row.
    ``tasks`` is the partition count for merging days and joining rows to sessions; by default Spark chooses.
    """
    numbered, partials = _daily_partial_sessions(
        df, keys, time_col, gap_cutoff, measures, tasks
    )
    session_window = Window.partitionBy(*keys, "inner_day", "session")
    aggregates = _session_aggregates(measures)
    offsets = {
        f"{name}_so_far": F.sum(name).over(session_window.orderBy("start_time"))
        - F.col(name)
        for name in running
    }
    session_columns = [
        expr.over(session_window).alias(name) for name, expr in aggregates.items()
    ]
    session_stats = partials.withColumns(offsets).select(
        *keys, DAY_COLUMN, "part", *session_columns, *offsets
    )
    join_keys = [*keys, DAY_COLUMN, "part"]
    session_rows = maybe_repartition(
        numbered.drop("start_time", "end_time"), tasks, *join_keys
    )
    joined = session_rows.join(
        maybe_repartition(session_stats, tasks, *join_keys).hint("merge"), join_keys
    )
    part_window = Window.partitionBy(*keys, DAY_COLUMN, "part").orderBy(time_col)
    running_totals = {
        column: F.col(column) + F.sum(measures[name][1]).over(part_window)
        for name, column in zip(running, offsets)
    }
    return joined.withColumns(running_totals).select(
        *df.columns, *aggregates, *running_totals
    )


def _session_aggregates(measures: Mapping[str, Measure]) -> dict[str, Column]:
    time_bounds = {"start_time": F.min("start_time"), "end_time": F.max("end_time")}
    return time_bounds | {
        name: agg_func(F.col(name)) for name, (agg_func, _) in measures.items()
    }


def _daily_partial_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_cutoff: Column,
    measures: Mapping[str, Measure],
    tasks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a per-day ``part`` ID, and the aggregated partial sessions with a ``session`` ID."""
    if DAY_COLUMN not in df.columns:
        df = df.withColumn(DAY_COLUMN, epoch_period_index(time_col, DAY_S))
    intervals = df.withColumns(
        {
            "start_time": F.col(time_col),
            "end_time": F.col(time_col),
            "reach": gap_cutoff,
        }
    )
    day_window = Window.partitionBy(*keys, DAY_COLUMN).orderBy(time_col)
    is_boundary = (
        F.lag(time_col).over(day_window).isNull()
        | F.lead(time_col).over(day_window).isNull()
    )
    numbered = _number_runs(
        intervals.withColumn("at_border", is_boundary), day_window, "part"
    )
    partials = (
        numbered.withColumns({name: expr for name, (_, expr) in measures.items()})
        .groupBy(*keys, DAY_COLUMN, "part")
        .agg(
            F.min("reach").alias("reach"),
            F.when(~F.max("at_border"), F.col(DAY_COLUMN)).alias("inner_day"),
            *(expr.alias(name) for name, expr in _session_aggregates(measures).items()),
        )
    )
    partials = maybe_repartition(partials, tasks, *keys, "inner_day")
    return numbered, _number_runs(
        partials,
        Window.partitionBy(*keys, "inner_day").orderBy("start_time"),
        "session",
    )


def _number_runs(
    intervals: DataFrame, window: WindowSpec, output_col: str
) -> DataFrame:
    new_run_flag = F.when(
        F.lag("end_time").over(window) >= F.col("reach"), 0
    ).otherwise(1)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return intervals.withColumn(output_col, new_run_flag).withColumn(
        output_col, F.sum(output_col).over(running_window)
    )
