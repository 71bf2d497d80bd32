"""Tests for corridor clustering, anomaly scoring and smoothing on synthetic flights with known ground truth."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from skytally.models import corridors, profiles, smoothing, unusual
from skytally.operators import tracks
from skytally.queries import learning
from skytally.session import TARGET_PARTITION_ROWS, TASK_ROWS, overridden
from skytally.workspace import materialize
from tests.brute_force import haversine_distance_m
from tests.builders import (
    at,
    count_occurrences,
    box_wkt,
    make_flights_df,
    make_df,
    collect_records,
    state,
)
from tests.jobs import stage_widths

METRES_PER_DEGREE = 111_195.08


def make_trip(address, offset_deg, altitude=10_000.0, speed=220.0, lands=True):
    """Build a flight between airports at longitudes 0 and 10, with sample positions seeded by its address."""
    rng = random.Random(address)
    start_minute, offset_deg = 20 * 60 + rng.randrange(300), offset_deg + rng.gauss(
        0, 0.02
    )
    route_fractions = [
        0.0,
        *np.arange(rng.uniform(0.01, 0.1), 0.99, 0.1).tolist(),
        *[1.0] * lands,
    ]
    return [
        state(
            address,
            at(0, start_minute + 10 * poll),
            longitude=10 * fraction,
            latitude=offset_deg * math.sin(math.pi * fraction),
            on_ground=fraction in (0, 1),
            baro_altitude=altitude + rng.gauss(0, 100),
            velocity=speed + rng.gauss(0, 3),
        )
        for poll, fraction in enumerate(route_fractions)
    ]


@pytest.fixture(scope="module")
def traffic(spark):
    trips = [make_trip(f"north{n}", 0.5) for n in range(30)] + [
        make_trip(f"south{n}", -0.5) for n in range(20)
    ]
    trips += [
        make_trip("detour", 2.5),
        make_trip("low", 0.5, altitude=3000.0),
        make_trip("slow", 0.5, speed=110.0),
    ]
    trips += [make_trip(f"lost{n}", 0.5, lands=False) for n in range(4)]
    edge_cases = [
        state(None),
        state("single"),
        state("unnamed", callsign=None),
        *trips[0],
    ]
    return profiled(spark, sum(trips, edge_cases))


def profiled(spark, rows):
    airports = [
        (n, None, "airport", None, box_wkt(x - 0.05, -0.05, x + 0.05, 0.05))
        for n, x in ((1, 0), (2, 10))
    ]
    return materialize(
        profiles.build_flight_profiles(
            make_flights_df(spark, rows), make_df(spark, "airspace_zones", airports)
        )
    )


def make_overnight_flight(address, position_fn):
    """Build a 41-point flight spanning midnight. `position_fn` maps the elapsed time fraction to a position."""
    positions = [
        dict(zip(("longitude", "latitude"), position_fn(poll / 40)))
        for poll in range(41)
    ]
    return [
        state(address, at(21, 10 * poll), on_ground=poll % 40 == 0, **position)
        for poll, position in enumerate(positions)
    ]


def test_wider_detours_score_higher_and_are_excluded_from_straight_corridor(spark):
    offsets = {f"straight{n}": n / 3000 for n in range(30)} | {
        str(offset): offset for offset in (2.5, 8, 9, 15)
    }
    trips = [
        make_overnight_flight(
            address, lambda s: (10 * s, offset * math.sin(math.pi * s))
        )
        for address, offset in offsets.items()
    ]
    profiles_df = profiled(spark, sum(trips, []))
    scores = dict(
        count_occurrences(
            unusual.score_unusual_flights(profiles_df), "icao24", "path_score"
        ).keys()
    )
    assert 1 < scores["2.5"] < scores["8"] < scores["9"] < scores["15"]
    straight_df = corridors.assign_corridors(profiles_df).filter(
        "kind = 'between' AND corridor = 1"
    )
    assert set(count_occurrences(straight_df, "icao24")) == {
        f"straight{n}" for n in range(30)
    }


def test_round_trips_are_scored_and_unavailable_scores_are_null(spark):
    radii = {f"local{n}": 0.2 + n / 500 for n in range(10)} | {"far": 2.0}
    trips = [
        make_overnight_flight(address, lambda s: (2 * radius * min(s, 1 - s), 0.0))
        for address, radius in radii.items()
    ]
    jump_rows = [
        state("jumping", at(1), longitude=0.0),
        state("jumping", at(1, 10), longitude=90.0),
    ]
    scored_df = unusual.score_unusual_flights(
        profiled(spark, sum(trips, jump_rows + make_trip("lost", 0.5, lands=False)))
    )
    by_address = {row["icao24"]: row for row in collect_records(scored_df)}
    assert (by_address["far"]["unusual_rank"], by_address["far"]["reason"]) == (
        1,
        "path",
    )
    assert (
        by_address["lost"]["path_score"] is None
        and by_address["lost"]["score"] is not None
    )
    assert (by_address["jumping"]["score"], by_address["jumping"]["unusual_rank"]) == (
        None,
        None,
    )


def test_distinct_paths_between_same_airports_form_separate_corridors(traffic):
    assigned_df = corridors.assign_corridors(traffic)
    assert {
        corridor
        for address, corridor in count_occurrences(assigned_df, "icao24", "corridor")
        if address.startswith("south")
    } == {2}
    summaries = {
        (row["kind"], row["corridor"]): row
        for row in collect_records(corridors.summarize_corridors(assigned_df))
    }
    assert {key: (row["flights"], row["usual"]) for key, row in summaries.items()} == {
        ("between", 1): (32, True),
        ("between", 2): (20, True),
        ("between", 3): (1, False),
        ("departure", 1): (36, True),
        ("departure", 2): (20, True),
        ("departure", 3): (1, False),
        ("arrival", 1): (32, True),
        ("arrival", 2): (20, True),
        ("arrival", 3): (1, False),
    }
    assert max(row["width_m"] for row in summaries.values()) < 5000
    assert summaries["between", 2]["centre_line"][3] == pytest.approx(
        [5.0, -0.5], abs=0.03
    )


@pytest.mark.parametrize("aircraft, tasks", [(8, 8), (12, 12)])
def test_profile_partition_count_scales_with_flight_count(spark, aircraft, tasks):
    with overridden(spark, {TARGET_PARTITION_ROWS.key: 41}):
        profiles_df = profiled(
            spark,
            [
                row
                for n in range(aircraft)
                for row in make_overnight_flight(str(n), lambda s: (10 * s, 0.0))
            ],
        )
    assert profiles_df.rdd.getNumPartitions() == tasks
    actual = count_occurrences(profiles_df.selectExpr("part", "route.*", "size(gates)"))
    assert actual == {
        (part, 1, 2, profiles.NUM_GATES): aircraft for part in profiles.FLIGHT_PARTS
    }


def test_all_profiling_shuffles_are_sized_from_input(spark, capsys):
    flights_df = make_flights_df(
        spark,
        [
            row
            for n in range(8)
            for row in make_overnight_flight(str(n), lambda s: (10 * s, 0.0))
        ],
    )
    airports_df = make_df(
        spark,
        "airspace_zones",
        [(1, None, "airport", None, box_wkt(-0.05, -0.05, 0.05, 0.05))],
    )
    with overridden(spark, {TARGET_PARTITION_ROWS.key: 41}):
        profiles.build_flight_profiles(flights_df, airports_df).explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert (
        shuffles
        and [line for line in shuffles if ", 8), REPARTITION_BY_NUM" not in line] == []
    )


def test_distinct_points_keeps_first_report_in_sort_order_across_partitions(
    spark, either_method
):
    hot_key_rows = [state("repeated", longitude=float(1 + n % 5)) for n in range(100)]
    other_rows = [
        state(str(n), longitude=longitude)
        for n in range(10)
        for longitude in (3.0, 2.0)
    ]
    deduplicated_df = tracks.distinct_points(
        make_flights_df(spark, hot_key_rows + other_rows), tasks=8
    )
    assert deduplicated_df.rdd.getNumPartitions() == 8
    assert count_occurrences(deduplicated_df, "icao24", "longitude") == {
        ("repeated", 1.0): 1
    } | {(str(n), 2.0): 1 for n in range(10)}


def test_smaller_target_partitions_increase_corridor_assignment_parallelism(
    spark, traffic
):
    expected = count_occurrences(
        corridors.assign_corridors(traffic), "icao24", "kind", "corridor"
    )
    max_task_counts = []
    for target_rows in (100, 50):
        with overridden(spark, {TARGET_PARTITION_ROWS.key: target_rows}), stage_widths(
            spark
        ) as task_counts:
            assert (
                count_occurrences(
                    corridors.assign_corridors(traffic), "icao24", "kind", "corridor"
                )
                == expected
            )
        max_task_counts.append(max(task_counts))
    assert max_task_counts[0] < max_task_counts[1]


def test_corridor_summary_is_correct_with_multiple_partitions(spark):
    trips = [make_trip(f"north{n}", 0.5) for n in range(30)] + [
        make_trip(f"south{n}", -0.5) for n in range(20)
    ]
    with overridden(spark, {TARGET_PARTITION_ROWS.key: 100}):
        profiles_df = profiled(spark, sum(trips, []))
    with stage_widths(spark) as task_counts:
        summary_df = corridors.summarize_corridors(
            corridors.assign_corridors(profiles_df)
        )
    assert max(task_counts) == 8
    assert count_occurrences(summary_df, "corridor", "flights", "share") == {
        (1, 30, 0.6): 3,
        (2, 20, 0.4): 3,
    }


def test_injected_anomalies_rank_first_with_expected_reasons(traffic):
    ranked = sorted(
        count_occurrences(
            unusual.score_unusual_flights(traffic),
            "unusual_rank",
            "icao24",
            "reason",
            "score",
        )
    )
    assert [rank for rank, *_ in ranked] == list(range(1, 58))
    assert {row[1:3] for row in ranked[:3]} == {
        ("detour", "path"),
        ("low", "altitude"),
        ("slow", "speed"),
    }
    assert ranked[2][3] > 3 * ranked[3][3]


def simulate_noisy_flights(
    position_std_m=300.0, velocity_std_mps=2.0, acceleration_std=0.3, step_s=10
):
    """Return noisy reports and true positions for randomly accelerating aircraft near the equator around midnight."""
    rng = np.random.default_rng(1)
    reports = []
    ground_truth = {}
    for address in map(str, range(40)):
        velocities = np.cumsum(
            rng.normal(0, acceleration_std, (50 * step_s, 2)), axis=0
        ) + (200, 20)
        positions = np.cumsum(velocities, axis=0)
        for second in range(0, len(velocities), step_s):
            time, (east, north) = at(23, 55, second), velocities[second] + rng.normal(
                0, velocity_std_mps, 2
            )
            x, y = (
                positions[second] + rng.normal(0, position_std_m, 2)
            ) / METRES_PER_DEGREE
            velocity_fields = {
                "velocity": math.hypot(east, north),
                "true_track": math.degrees(math.atan2(east, north)),
            }
            reports.append(
                state(address, time, longitude=x, latitude=y, **velocity_fields)
            )
            ground_truth[address, time] = dict(
                zip(("longitude", "latitude"), positions[second] / METRES_PER_DEGREE)
            )
    return reports, ground_truth


def test_estimate_noise_recovers_simulated_parameters(spark):
    noise = smoothing.estimate_noise(
        smoothing.prepare_tracks(make_flights_df(spark, simulate_noisy_flights()[0]))
    )
    assert noise == pytest.approx((300.0, 2.0, 0.3), rel=0.25)


def test_smoothing_reduces_position_error_and_flags_outlier(spark):
    reports, ground_truth = simulate_noisy_flights()
    reports[20]["latitude"] += 1
    reports[30]["velocity"] = None
    smoothed = collect_records(
        smoothing.smooth_tracks(
            make_flights_df(spark, [*reports, *reports[:9], state(None)])
        )
    )
    estimates = [
        {"longitude": row["smoothed_longitude"], "latitude": row["smoothed_latitude"]}
        for row in smoothed
    ]
    errors = [
        haversine_distance_m(
            position, ground_truth[row["icao24"], row["time_position"]]
        )
        for position, row in zip(estimates, smoothed)
    ]
    assert len(smoothed) == len(reports)
    assert np.mean(errors) < 100 and max(errors) < 400
    assert [row["latitude"] for row in smoothed if row["outlier"]] == [
        reports[20]["latitude"]
    ]


def test_estimate_noise_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError, match="did not settle"):
        smoothing.estimate_noise(
            smoothing.prepare_tracks(
                make_flights_df(spark, simulate_noisy_flights()[0])
            ),
            max_passes=1,
        )


def make_equatorial_track(num_points, step_s, jump_indices=(), start=at(23)):
    def compute_position(index):
        longitude = (200 * index * step_s + 90 * math.sin(index**2)) / METRES_PER_DEGREE
        return {
            "longitude": (longitude + 180) % 360 - 180,
            "latitude": float(index in jump_indices),
        }

    return [
        state(time=start + timedelta(seconds=index * step_s), **compute_position(index))
        for index in range(num_points)
    ]


def collect_smoothed_tracks(spark, rows):
    return collect_records(
        smoothing.smooth_tracks(
            make_flights_df(spark, rows), smoothing.NoiseParams()
        ).orderBy("time_position", "icao24")
    )


@pytest.mark.parametrize(
    "points, jumps", [(200, range(10, 200, 19)), (700, [511, 512, 513]), (700, [512])]
)
def test_all_position_jumps_are_flagged_as_outliers(spark, points, jumps):
    track = collect_smoothed_tracks(spark, make_equatorial_track(points, 10, jumps))
    assert [index for index, row in enumerate(track) if row["outlier"]] == list(jumps)
    assert max(abs(row["smoothed_latitude"]) for row in track) * METRES_PER_DEGREE < 1


@pytest.mark.parametrize(
    "points, step_s", [(900, 10), (800, 1700)], ids=["hours", "weeks"]
)
def test_smoothing_is_independent_of_day_boundaries_and_chunking(
    spark, monkeypatch, points, step_s
):
    with overridden(
        spark, {TASK_ROWS.key: 40, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        chunked = collect_smoothed_tracks(spark, make_equatorial_track(points, step_s))
    monkeypatch.setattr(smoothing, "_SECTION_S", 10**9)
    unchunked = collect_smoothed_tracks(
        spark, make_equatorial_track(points, step_s, start=at(1))
    )
    for column in ("smoothed_longitude", "smoothed_velocity", "position_error_m"):
        assert [row[column] for row in chunked] == pytest.approx(
            [row[column] for row in unchunked], abs=1e-8
        )


def test_cyclic_reduction_matches_dense_inverse():
    rng, num_blocks = np.random.default_rng(0), 11
    upper = rng.normal(size=(num_blocks, 2, 2))
    rhs = rng.normal(size=(num_blocks, 2, 3))
    upper[-1] = 0
    diagonal = 9 * np.eye(2) + upper @ upper.mT
    indices = np.arange(num_blocks)
    dense = np.zeros((num_blocks, num_blocks, 2, 2))
    dense[indices, indices] = diagonal
    dense[indices[:-1], indices[1:]], dense[indices[1:], indices[:-1]] = (
        upper[:-1],
        upper[:-1].mT,
    )
    inverse = np.linalg.inv(dense.swapaxes(1, 2).reshape(2 * num_blocks, -1))
    solution, variance, _ = smoothing.solve_block_tridiagonal(diagonal, upper, rhs)
    assert np.allclose(solution.reshape(-1, 3), inverse @ rhs.reshape(-1, 3))
    assert np.allclose(
        variance, inverse.reshape(num_blocks, 2, num_blocks, 2)[indices, :, indices]
    )


def test_smoothing_preserves_low_speed_after_takeoff(spark):
    climb_out = [(0, 40.0), (85, 230.0), (223, 230.0), (361, 230.0)]
    rows = [
        state(
            time=at(0, 10 * poll),
            longitude=1000 * km / METRES_PER_DEGREE,
            latitude=0.0,
            velocity=speed,
        )
        for poll, (km, speed) in enumerate(climb_out)
    ]
    for row in collect_records(
        smoothing.smooth_tracks(make_flights_df(spark, rows), smoothing.NoiseParams())
    ):
        assert (row["smoothed_velocity"], row["outlier"]) == (
            pytest.approx(row["velocity"], abs=5),
            False,
        )


def test_single_report_without_speed_has_null_smoothed_velocity(spark):
    (row,) = collect_records(
        smoothing.smooth_tracks(make_flights_df(spark, [state(velocity=None)]))
    )
    assert (row["smoothed_longitude"], row["smoothed_velocity"]) == (
        pytest.approx(1.35),
        None,
    )


def test_corridor_flight_counts_match_assignments(spark, data_dir):
    key_columns = ["kind", "origin_zone_id", "destination_zone_id", "corridor"]
    flight_counts = {
        row[:-1]: row[-1]
        for row in count_occurrences(
            learning.cluster_routes(spark, data_dir), *key_columns, "flights"
        )
    }
    assert flight_counts == count_occurrences(
        learning.flight_corridors(spark, data_dir), *key_columns
    )


def test_smoothing_chunk_size_is_bounded(spark, monkeypatch):
    original_whole_groups = smoothing.whole_groups

    def iter_size_checked_chunks(batches, group_starts_fn, rows):
        for chunk in original_whole_groups(batches, group_starts_fn, rows):
            if len(chunk) > 25_000:
                raise MemoryError(f"{len(chunk)} points at once")
            yield chunk

    monkeypatch.setattr(smoothing, "whole_groups", iter_size_checked_chunks)
    flight_df = make_flights_df(
        spark, [state(time=at(0, poll), longitude=0.15 * poll) for poll in range(20)]
    ).drop("icao24")
    fleet_df = spark.range(2500).selectExpr("string(id) AS icao24").crossJoin(flight_df)
    with overridden(spark, {"spark.sql.shuffle.partitions": 1}):
        assert (
            smoothing.smooth_tracks(fleet_df, smoothing.NoiseParams()).count() == 50_000
        )
