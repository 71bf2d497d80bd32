"""Prepare flight points for NumPy processing: sorted by Spark, with thousands of flights per batch."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.functions.fields import normalize_callsign
from skytally.operators.chunks import key_change_mask
from skytally.operators.skew import find_skewed_keys
from skytally.operators.timelines import with_sessions, session_gap_cutoff
from skytally.operators.tracks import FLIGHT_KEY, POSITION, flight_points

POINT_COLUMNS = ("time_position", *POSITION)


def split_skewed_points(
    flights: DataFrame, max_gap_s: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split flight points into (non-skewed, skewed) by key; the second is None if no key is skewed.

    Skewed points include their flight's ``start_time`` so that each flight can be processed by a separate task.
    """
    points = flight_points(flights).select(*FLIGHT_KEY, *POINT_COLUMNS)
    is_skewed = find_skewed_keys(
        flights.withColumn("callsign", normalize_callsign()), FLIGHT_KEY
    )
    if is_skewed is None:
        return points, None
    sessionized = with_sessions(
        points.filter(is_skewed),
        FLIGHT_KEY,
        "time_position",
        session_gap_cutoff("time_position", max_gap_s),
        {},
    )
    return points.filter(~is_skewed), sessionized.drop("end_time")


def partition_and_sort_by_flight(points: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition points by address, callsign and ``extra_keys``, then sort each partition by those keys and time."""
    keys = [*FLIGHT_KEY, *extra_keys]
    return points.repartition(*keys).sortWithinPartitions(*keys, "time_position")


def epoch_seconds(batch: pa.RecordBatch) -> np.ndarray:
    return batch["time_position"].cast(pa.int64()).to_numpy() / 1e6


def flight_start_mask(
    batch: pa.RecordBatch, max_gap_s: int, *extra_keys: str
) -> np.ndarray:
    """Return a boolean mask of the first point of each flight in a batch sorted by flight key and time."""
    seconds = epoch_seconds(batch)
    return key_change_mask(batch, [*FLIGHT_KEY, *extra_keys]) | (
        np.diff(seconds, prepend=seconds[:1]) > max_gap_s
    )
