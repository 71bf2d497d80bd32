"""Flag position spikes: points that a flight cannot have reached from its last accepted point.

Each result depends on the earlier ones in the same flight, so Spark partitions and sorts the flights, and numpy
scans them batch by batch. Reports are already deduplicated to one point per address and second, so a
flight has at most 86,400 points per day, however skewed the input table is.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.functions.rings import unit_vectors
from skytally.functions.sphere import EARTH_RADIUS_M
from skytally.operators.chunks import with_group_starts
from skytally.operators.flight_order import (
    epoch_seconds,
    flight_start_mask,
    partition_and_sort_by_flight,
    split_skewed_points,
)
from skytally.operators.tracks import MAX_GAP_S


def despike_tracks(
    flights: DataFrame, max_speed_mps: float = 400.0, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Return each flight point with its implied speed from the last accepted point and an ``accepted`` flag.

    The last accepted point is the only state kept between batches, so memory use is constant regardless of
    flight length.
    """

    def despike_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_accepted = np.zeros((1, 4))
        for batch, starts in with_group_starts(
            batches, lambda record_batch: flight_start_mask(record_batch, max_gap_s)
        ):
            positions = unit_vectors(
                batch["longitude"].to_numpy(), batch["latitude"].to_numpy()
            )
            fixes = np.vstack(
                [last_accepted, np.column_stack([positions, epoch_seconds(batch)])]
            )
            speeds = _speeds_from_accepted(
                fixes, np.append(True, starts), max_speed_mps
            )
            accepted = ~(speeds > max_speed_mps)
            last_accepted = fixes[accepted][-1:]
            with_speed = batch.append_column(
                "speed_mps", pa.array(speeds[1:], mask=starts)
            )
            yield with_speed.append_column("accepted", pa.array(accepted[1:]))

    regular_points, skewed_points = split_skewed_points(flights, max_gap_s)
    schema = (
        regular_points.schema.toNullable()
        .add("speed_mps", "double")
        .add("accepted", "boolean")
    )
    flagged = partition_and_sort_by_flight(regular_points).mapInArrow(
        despike_partition, schema
    )
    if skewed_points is None:
        return flagged
    return flagged.union(
        partition_and_sort_by_flight(skewed_points, "start_time")
        .drop("start_time")
        .mapInArrow(despike_partition, schema)
    )


def _speeds_from_accepted(
    fixes: np.ndarray, starts: np.ndarray, max_speed_mps: float
) -> np.ndarray:
    """Compute the speed to each fix (x, y, z, seconds) from the last accepted fix, or NaN where a flight starts.

    Speeds are first computed between consecutive fixes. After a jump, they are recomputed from the point
    before the jump until one is within the speed limit.
    """

    def compute_speeds(origins: np.ndarray, targets: slice) -> np.ndarray:
        origin_xyz = origins[..., :3]
        target_xyz = fixes[targets, :3]
        angle = 2 * np.arctan2(
            np.linalg.norm(target_xyz - origin_xyz, axis=1),
            np.linalg.norm(target_xyz + origin_xyz, axis=1),
        )
        elapsed = fixes[targets, 3] - origins[..., 3]
        return (
            EARTH_RADIUS_M
            * angle
            / np.where(starts[targets] | (elapsed <= 0), np.nan, elapsed)
        )

    speeds = np.append(np.nan, compute_speeds(fixes[:-1], slice(1, None)))
    cursor = 0
    for jump_index in np.flatnonzero(speeds > max_speed_mps).tolist():
        if jump_index < cursor:
            continue
        cursor = jump_index + 1
        window_size = 32
        recovered = False
        while not recovered and cursor < len(fixes):
            window_speeds = compute_speeds(
                fixes[jump_index - 1], slice(cursor, cursor + window_size)
            )
            within_limit = ~(window_speeds > max_speed_mps)
            recovered = within_limit.any()
            count = within_limit.argmax() + 1 if recovered else len(window_speeds)
            speeds[cursor : cursor + count] = window_speeds[:count]
            cursor = cursor + count
            window_size = 2 * window_size
    return speeds
