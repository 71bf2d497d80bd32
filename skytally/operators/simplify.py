"""Simplify flight tracks for map display using the Douglas-Peucker algorithm (1973).

Flights with non-skewed keys are simplified in NumPy, thousands per batch. A flight under a widely shared address
can be arbitrarily long. The algorithm splits a line into independent segments, so the initial splits of such
flights run in Spark until every segment fits in a task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.chunks import key_change_mask, whole_groups
from skytally.operators.flight_order import (
    POINT_COLUMNS,
    flight_start_mask,
    partition_and_sort_by_flight,
    split_skewed_points,
)
from skytally.operators.skew import Lookup
from skytally.operators.tracks import FLIGHT_KEY, MAX_GAP_S, POSITION
from skytally.session import TASK_ROWS
from skytally.workspace import materialize

# The "stretch" column identifies a segment by the timestamp of its first point.
_SEGMENT_KEY = (*FLIGHT_KEY, "stretch")


def simplify_tracks(
    flights: DataFrame, tolerance_deg: float = 0.02, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Return the points needed to keep each track within ``tolerance_deg`` (planar degrees) of the original."""
    non_skewed, skewed = split_skewed_points(flights, max_gap_s)
    simplified = _simplify_lines(
        partition_and_sort_by_flight(non_skewed),
        lambda batch: flight_start_mask(batch, max_gap_s),
        tolerance_deg,
    )
    result = simplified.select(
        *FLIGHT_KEY, F.col("line_start").alias("start_time"), *POINT_COLUMNS
    )
    if skewed is None:
        return result

    segments = partition_and_sort_by_flight(
        _split_oversized_tracks(skewed, tolerance_deg), "stretch"
    )
    simplified = _simplify_lines(
        segments, lambda batch: key_change_mask(batch, _SEGMENT_KEY), tolerance_deg
    )
    # Deduplicate split points, which appear in both adjacent segments.
    return result.union(simplified.select(*result.columns).distinct())


def _split_oversized_tracks(points: DataFrame, tolerance: float) -> DataFrame:
    """Split tracks into segments that fit in a task. An oversized segment within tolerance keeps only its endpoints."""
    max_task_rows = TASK_ROWS.of(points.sparkSession)
    time = F.col("time_position")
    segments = materialize(points.withColumn("stretch", F.col("start_time")))
    while True:
        segment_stats = segments.groupBy(*_SEGMENT_KEY).agg(
            F.count("*").alias("size"),
            F.min(F.struct(*POINT_COLUMNS)).alias("a"),
            F.max(F.struct(*POINT_COLUMNS)).alias("b"),
        )
        oversized = Lookup(
            segment_stats.filter(F.col("size") > max_task_rows), *_SEGMENT_KEY
        )
        if oversized.is_empty:
            return segments
        farthest = F.min(F.struct((-_distance_from_chord()).alias("nearness"), time))
        split_points = (
            oversized.join_to(segments)
            .groupBy(*_SEGMENT_KEY)
            .agg(
                (-farthest["nearness"] <= tolerance).alias("straight"),
                farthest["time_position"].alias("cut"),
                F.max(time).alias("until"),
            )
        )
        with_splits = Lookup(split_points, *_SEGMENT_KEY).join_to(segments, "left")
        segment_start = F.col("stretch")
        split_time = F.col("cut")
        new_segment_starts = (
            F.when(
                F.col("straight"),
                F.when(
                    time.isin(segment_start, F.col("until")), F.array(segment_start)
                ),
            )
            .when(time > split_time, F.array(split_time))
            .when(time == split_time, F.array(segment_start, split_time))
            .otherwise(F.array(segment_start))
        )
        segments = materialize(
            with_splits.select(
                *points.columns, F.explode(new_segment_starts).alias("stretch")
            )
        )


def _distance_from_chord() -> Column:
    """Return the distance from a point to the line segment between ``a`` and ``b``."""
    chord_x, chord_y = (F.col(f"b.{name}") - F.col(f"a.{name}") for name in POSITION)
    offset_x, offset_y = (F.col(name) - F.col(f"a.{name}") for name in POSITION)
    projection = F.try_divide(
        offset_x * chord_x + offset_y * chord_y, chord_x * chord_x + chord_y * chord_y
    )
    fraction = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.hypot(offset_x - fraction * chord_x, offset_y - fraction * chord_y)


def _simplify_lines(
    lines: DataFrame,
    start_mask_fn: Callable[[pa.RecordBatch], np.ndarray],
    tolerance: float,
) -> DataFrame:
    """Simplify pre-sorted lines and return the retained points, each with its line's start time."""
    chunk_size = TASK_ROWS.of(lines.sparkSession)

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in whole_groups(batches, start_mask_fn, chunk_size):
            start_mask = start_mask_fn(chunk)
            line_start = chunk["time_position"].take(
                np.flatnonzero(start_mask)[start_mask.cumsum() - 1]
            )
            keep_mask = _douglas_peucker(
                chunk["longitude"].to_numpy(),
                chunk["latitude"].to_numpy(),
                start_mask,
                tolerance,
            )
            yield chunk.append_column("line_start", line_start).filter(keep_mask)

    return lines.mapInArrow(
        simplify_batches, lines.schema.toNullable().add("line_start", "timestamp")
    )


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, start_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run vectorized Douglas-Peucker over many lines and return a mask of the points to keep.

    Each pass splits every segment that exceeds ``tolerance`` at its farthest point.
    """
    keep_mask = start_mask | np.roll(start_mask, -1)
    anchors, pending = np.flatnonzero(keep_mask), np.flatnonzero(~keep_mask)
    left, right = (anchors[anchors.searchsorted(pending) + side] for side in (-1, 0))
    while len(pending):
        chord_x, chord_y, offset_x, offset_y = (
            coords[end] - coords[left] for end in (right, pending) for coords in (x, y)
        )
        fraction = np.clip(
            (offset_x * chord_x + offset_y * chord_y)
            / np.maximum(chord_x**2 + chord_y**2, 1e-300),
            0,
            1,
        )
        distance = np.hypot(
            offset_x - fraction * chord_x, offset_y - fraction * chord_y
        )
        is_segment_start = np.diff(left, prepend=-1) != 0
        start_indices = np.flatnonzero(is_segment_start)
        segment_ids = is_segment_start.cumsum() - 1
        max_distance = np.maximum.reduceat(distance, start_indices)[segment_ids]
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance, pending, len(x)), start_indices
        )[segment_ids]
        should_split = max_distance > tolerance
        keep_mask[farthest[should_split]] = True
        left, right = np.where(pending > farthest, farthest, left), np.where(
            pending < farthest, farthest, right
        )
        pending, left, right = (
            indices[should_split & (pending != farthest)]
            for indices in (pending, left, right)
        )
    return keep_mask
