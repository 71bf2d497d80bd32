"""Estimate true positions and speeds with a Kalman smoother whose noise parameters are learned from the data.

The model assumes constant velocity with random acceleration, and independent measurement errors in position and
velocity. The most likely track is then the solution of a block-tridiagonal system, which is solved for thousands
of flights at once. The three noise parameters are shared by all flights: each pass sums the squared residuals and
their degrees of freedom over the whole table, and their ratios give the next variance estimates.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import DAY_S, seconds_between
from skytally.functions.sphere import EARTH_RADIUS_M, Vector
from skytally.models.plausible import plausible
from skytally.operators.chunks import whole_groups
from skytally.operators.flight_order import (
    epoch_seconds,
    flight_start_mask,
    partition_and_sort_by_flight,
)
from skytally.operators.timelines import with_sessions, session_gap_cutoff
from skytally.operators.tracks import FLIGHT_KEY, MAX_GAP_S, POSITION, flight_points
from skytally.session import TASK_ROWS
from skytally.workspace import materialize

_REPORTED = (*FLIGHT_KEY, "time_position", *POSITION, "velocity", "true_track")
_SECTION = ("start_time", "section")
_STATE = [f"{vector}_{axis}" for vector in ("place", "motion") for axis in "xyz"]

# Each flight is smoothed in a single task unless it lasts over a week (e.g. a stuck transponder). Those are split
# into one-week sections with a day of overlap on each side, far longer than the smoother's effective memory.
_SECTION_S, _CONTEXT_S = 7 * DAY_S, DAY_S
# A position is rejected if it is this many standard deviations from what the rest of its flight predicts, and a step
# to or from it exceeds the reported speed by this factor. The second condition avoids rejecting sharp turns.
_OUTLIER_DEVIATIONS = 6.0
_OUTLIER_SPEED_FACTOR = 1.1
_VAGUE_PRIOR = np.diag([1e12, 1e6])
# Fitting uses over a kilobyte of memory per point, so each task processes flights in chunks of about this many points.
_CHUNK_POINTS = 20_000


class NoiseParams(NamedTuple):
    """Per-axis standard deviations of position, velocity, and the change in velocity over 1 s."""

    position_m: float = 100.0
    velocity_mps: float = 3.0
    acceleration: float = 1.0


def prepare_tracks(flights: DataFrame) -> DataFrame:
    """Return points sorted by flight, with position and velocity vectors, materialized for multiple passes."""
    position = Vector.at()
    heading = F.radians("true_track")
    east = Vector(
        -F.sin(F.radians("longitude")), F.cos(F.radians("longitude")), F.lit(0.0)
    )
    velocity = (
        east * F.sin(heading) + position.cross(east) * F.cos(heading)
    ) * plausible("velocity")
    points = flight_points(flights, "velocity", "true_track")
    sessionized = with_sessions(
        points,
        FLIGHT_KEY,
        "time_position",
        session_gap_cutoff("time_position", MAX_GAP_S),
        {},
    )

    def section_index(time_col: str, offset_s: int = 0) -> Column:
        return F.floor(
            F.greatest(seconds_between("start_time", time_col) + offset_s, F.lit(0))
            / _SECTION_S
        )

    last_section = F.least(
        section_index("time_position", _CONTEXT_S), section_index("end_time")
    )
    sectioned = sessionized.withColumn(
        "section",
        F.explode(
            F.sequence(section_index("time_position", -_CONTEXT_S), last_section)
        ),
    )
    is_primary_section = (F.col("section") == section_index("time_position")).alias(
        "own"
    )
    state_cols = [
        *(position * EARTH_RADIUS_M).columns("place_"),
        *velocity.columns("motion_"),
    ]
    return materialize(
        partition_and_sort_by_flight(sectioned, *_SECTION).select(
            *_REPORTED, *_SECTION, is_primary_section, *state_cols
        )
    )


def estimate_noise(
    tracks: DataFrame, max_passes: int = 200, tolerance: float = 0.05
) -> NoiseParams:
    """Fit noise parameters to prepared tracks, iterating until their relative change is within ``tolerance``.

    Raises ``ArithmeticError`` if they have not converged after ``max_passes``.
    """
    noise, chunk_size = NoiseParams(), _get_chunk_size(tracks)

    def compute_residual_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in whole_groups(batches, _flight_starts, chunk_size):
            sum_squares, dof = _ChunkSmoother(chunk, noise).evidence()
            yield pa.record_batch(
                {"level": NoiseParams._fields, "squares": sum_squares, "freedom": dof}
            )

    log_steps = np.zeros(len(noise))
    damping = np.ones(len(noise))
    for _ in range(max_passes):
        by_param = tracks.mapInArrow(
            compute_residual_stats, "level string, squares double, freedom double"
        ).groupBy("level")
        totals = by_param.agg(
            F.sum("squares").alias("squares"), F.sum("freedom").alias("freedom")
        )
        stats = [row for row in totals.collect() if row.freedom >= 1]
        target_noise = noise._replace(
            **{r.level: max(math.sqrt(r.squares / r.freedom), 0.01) for r in stats}
        )
        # Halve the step size of a parameter that oscillates, e.g. when a point is an outlier on alternate passes.
        prev_log_steps = log_steps
        log_steps = np.log(np.divide(target_noise, noise))
        damping[log_steps * prev_log_steps < 0] /= 2
        prev_noise, noise = noise, NoiseParams(
            *(noise * np.exp(damping * log_steps)).tolist()
        )
        # Skip parameters with a tiny share of the degrees of freedom: they converge slowly and have little effect.
        significant_params = [
            row.level
            for row in stats
            if row.freedom >= tolerance * sum(r.freedom for r in stats)
        ]
        if all(
            math.isclose(
                getattr(noise, name), getattr(prev_noise, name), rel_tol=tolerance
            )
            for name in significant_params
        ):
            return noise
    raise ArithmeticError(
        f"The noise levels did not settle in {max_passes} passes; the last were {noise}."
    )


def smooth_tracks(flights: DataFrame, noise: NoiseParams | None = None) -> DataFrame:
    """Return every flight point with its smoothed position, speed and track.

    ``position_error_m`` is the posterior standard deviation of the position, and ``outlier`` flags the reported
    positions that were rejected. ``noise`` is estimated from the flights if not provided.
    """
    tracks = prepare_tracks(flights)
    noise, chunk_size = noise or estimate_noise(tracks), _get_chunk_size(tracks)

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in whole_groups(batches, _flight_starts, chunk_size):
            smoother = _ChunkSmoother(chunk, noise)
            reported = {name: chunk[name] for name in (*_REPORTED, *_SECTION, "own")}
            is_unobserved = smoother.uncertainty > _VAGUE_PRIOR.diagonal() / 2
            state = np.where(is_unobserved[..., None], np.nan, smoother.state).reshape(
                -1, len(_STATE)
            )
            estimated = {
                name: pa.array(values, from_pandas=True)
                for name, values in zip(_STATE, state.T)
            }
            diagnostics = {
                "position_error_m": np.sqrt(smoother.uncertainty[:, 0]),
                "outlier": np.isinf(smoother.variance[:, 0]),
            }
            yield pa.record_batch(reported | estimated | diagnostics)

    schema = (
        tracks.schema.toNullable()
        .add("position_error_m", "double")
        .add("outlier", "boolean")
    )
    position = Vector.named("place_")
    velocity = Vector.named("motion_")
    heading = F.degrees(
        F.atan2(position.cross(velocity).z / EARTH_RADIUS_M, velocity.z)
    )
    return (
        tracks.mapInArrow(smooth_partition, schema)
        .where("own")
        .select(
            *_REPORTED,
            position.longitude().alias("smoothed_longitude"),
            position.latitude().alias("smoothed_latitude"),
            velocity.length().alias("smoothed_velocity"),
            F.pmod(heading, 360.0).alias("smoothed_track"),
            "position_error_m",
            "outlier",
        )
    )


def _get_chunk_size(tracks: DataFrame) -> int:
    return min(_CHUNK_POINTS, TASK_ROWS.of(tracks.sparkSession))


def _flight_starts(batch: pa.RecordBatch) -> np.ndarray:
    return flight_start_mask(batch, MAX_GAP_S, *_SECTION)


class _ChunkSmoother:
    """Vectorized smoother for a chunk of flights. Arrays are indexed by point, (position, velocity) and axis."""

    def __init__(self, chunk: pa.RecordBatch, noise: NoiseParams):
        self._starts = starts = _flight_starts(chunk)
        self._firsts = np.flatnonzero(starts)
        self._run = starts.cumsum() - 1
        reports = np.column_stack(
            [chunk[name].to_numpy(zero_copy_only=False) for name in _STATE]
        ).reshape(-1, 2, 3)
        self._reports = np.nan_to_num(reports)
        self.variance = np.where(
            np.isnan(reports[:, :, 0]), np.inf, np.square(noise[:2])
        )

        self._seconds = epoch_seconds(chunk)
        dt = np.where(starts, 1.0, np.diff(self._seconds, prepend=0.0))
        self._advance = np.eye(2) + dt[:, None, None] * np.array(
            [[0.0, 1.0], [0.0, 0.0]]
        )
        self._unit_drift = np.array(
            [[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]]
        ).transpose(2, 0, 1)
        self._acceleration = noise.acceleration

        self.state, self._covariance = np.zeros_like(reports), np.zeros_like(
            self._advance
        )
        points = np.arange(len(chunk))
        while len(points):
            self._smooth(points)
            points = self._reject_worst_positions()

    @property
    def uncertainty(self) -> np.ndarray:
        return np.abs(self._covariance.diagonal(axis1=1, axis2=2))

    def evidence(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each noise parameter's residual sum of squares and degrees of freedom over two horizontal axes."""
        squared_residuals, redundancy = self._residuals()
        step_indices = np.flatnonzero(~self._starts)
        process_residuals = (
            self.state[step_indices]
            - self._advance[step_indices] @ self.state[step_indices - 1]
        )
        process_sum_squares = (
            process_residuals
            * np.linalg.solve(self._unit_drift[step_indices], process_residuals)
        ).sum()
        effective_params = np.add.reduceat(
            (self.uncertainty / self.variance).sum(axis=1), self._firsts
        )
        dof = np.append(
            redundancy.sum(axis=0), np.maximum(effective_params - 2, 0).sum()
        )
        return np.append(squared_residuals.sum(axis=0), process_sum_squares), 2 * dof

    def _residuals(self) -> tuple[np.ndarray, np.ndarray]:
        is_used = np.isfinite(self.variance)
        return is_used * np.square(self._reports - self.state).sum(axis=2), is_used * (
            1 - self.uncertainty / self.variance
        )

    def _beside_jump(self) -> np.ndarray:
        """Return a mask of accepted points at either end of a step that is too long for the reported speeds."""
        accepted = np.flatnonzero(np.isfinite(self.variance[:, 0]))
        reports = self._reports[accepted]
        is_jump_endpoint = np.zeros(len(self._run), bool)
        speed = np.linalg.norm(reports[:, 1], axis=1)
        distance = np.linalg.norm(np.diff(reports[:, 0], axis=0), axis=1)
        max_distance = (
            _OUTLIER_SPEED_FACTOR
            * np.maximum(speed[:-1], speed[1:])
            * np.diff(self._seconds[accepted])
        )
        is_jump = (np.diff(self._run[accepted]) == 0) & (distance > max_distance)
        is_jump_endpoint[accepted[:-1][is_jump]] = is_jump_endpoint[
            accepted[1:][is_jump]
        ] = True
        return is_jump_endpoint

    def _reject_worst_positions(self) -> np.ndarray:
        """Reject each flight's worst position outliers and return the point indices of the affected flights.

        An outlier inflates its neighbours' residuals, so each call rejects only scores close to the flight's maximum.
        Velocities are never rejected: a plausible one that fits poorly indicates a take-off, a landing or a turn.
        """
        squared_residuals, redundancy = self._residuals()
        outlier_score = (
            squared_residuals / self.variance / np.maximum(redundancy, 1e-9)
        )[:, 0] * self._beside_jump()
        max_score = np.maximum.reduceat(outlier_score, self._firsts)[self._run]
        prev_score = np.where(self._starts, 0, np.roll(outlier_score, 1))
        next_score = np.roll(np.where(self._starts, 0, outlier_score), -1)
        # Tie-break: when two adjacent points conflict only with each other, keep the first.
        is_local_max = (outlier_score * (1 + 1e-3) >= prev_score) & (
            outlier_score > next_score * (1 + 1e-3)
        )
        rejected = (
            is_local_max
            & (outlier_score > _OUTLIER_DEVIATIONS**2)
            & (outlier_score >= max_score / 2)
        )
        self.variance[rejected, 0] = np.inf
        return np.flatnonzero(np.logical_or.reduceat(rejected, self._firsts)[self._run])

    def _smooth(self, points: np.ndarray) -> None:
        """Solve for the states as corrections to the reported values. ``points`` must index complete flights."""
        reports = self._reports[points]
        starts = self._starts[points]
        transition = self._advance[points]
        process_precision = (
            np.linalg.inv(self._acceleration**2 * self._unit_drift[points])
            * ~starts[:, None, None]
        )
        weighted_residuals = process_precision @ (
            reports - transition @ np.roll(reports, 1, axis=0)
        )
        diagonal = process_precision + np.roll(
            transition.mT @ process_precision @ transition, -1, axis=0
        )
        diagonal += np.eye(2) / self.variance[points, None]
        diagonal[starts] += np.linalg.inv(_VAGUE_PRIOR)
        upper = np.roll(-transition.mT @ process_precision, -1, axis=0)
        rhs = (
            np.roll(transition.mT @ weighted_residuals, -1, axis=0) - weighted_residuals
        )
        corrections, self._covariance[points], _ = solve_block_tridiagonal(
            diagonal, upper, rhs
        )
        self.state[points] = reports + corrections


def solve_block_tridiagonal(
    diagonal: np.ndarray, upper: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the solution of a symmetric system and the diagonal and upper blocks of its inverse.

    ``upper[i]`` couples block i to block i + 1, and the last entry is zero. Uses cyclic reduction: each step eliminates
    every other block in terms of its two neighbours, so the recursion depth is logarithmic in the number of blocks.
    """
    num_blocks = len(diagonal)
    if num_blocks == 1:
        inverse = np.linalg.inv(diagonal)
        return inverse @ rhs, inverse, upper
    if num_blocks % 2:
        diagonal = np.concatenate([diagonal, diagonal[:1]])
        upper, rhs = (
            np.concatenate([blocks, 0 * blocks[:1]]) for blocks in (upper, rhs)
        )
    odd_inverse = np.linalg.inv(diagonal[1::2])
    prev_coeff = -odd_inverse @ upper[::2].mT
    next_coeff = -odd_inverse @ upper[1::2]
    even_solution, even_cov, even_cross_cov = solve_block_tridiagonal(
        diagonal[::2]
        + upper[::2] @ prev_coeff
        + np.roll(upper[1::2].mT @ next_coeff, 1, axis=0),
        upper[::2] @ next_coeff,
        rhs[::2]
        + prev_coeff.mT @ rhs[1::2]
        + np.roll(next_coeff.mT @ rhs[1::2], 1, axis=0),
    )
    prev_cross_cov = prev_coeff @ even_cov + next_coeff @ even_cross_cov.mT
    next_cross_cov = prev_coeff @ even_cross_cov + next_coeff @ np.roll(
        even_cov, -1, axis=0
    )
    even_odd_pairs = [
        (
            even_solution,
            odd_inverse @ rhs[1::2]
            + prev_coeff @ even_solution
            + next_coeff @ np.roll(even_solution, -1, axis=0),
        ),
        (
            even_cov,
            odd_inverse
            + prev_cross_cov @ prev_coeff.mT
            + next_cross_cov @ next_coeff.mT,
        ),
        (prev_cross_cov.mT, next_cross_cov),
    ]
    return tuple(
        np.stack(pair, axis=1).reshape(-1, *pair[0].shape[1:])[:num_blocks]
        for pair in even_odd_pairs
    )
