"""Tests for track points, flight segments and track geometry."""

import json
import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from skytally.operators import airports, despike, simplify, tracks
from skytally.queries import movement
from skytally.sources import geojson
from tests.brute_force import haversine_distance_m, group_by_key, runs
from tests.builders import (
    at,
    count_occurrences,
    box_wkt,
    make_flights_df,
    make_df,
    collect_records,
    state,
)
from tests.comparison import assert_same_rows, run_sql


def generate_track_points():
    """Generate tracks with gaps, stops and spikes; one skewed track spans midnight and holds a third of the points."""
    rng, rows = random.Random(1), []
    for icao24, num_points in {
        "hot": 150,
        "single": 1,
        "pair": 2,
        **{f"a{n}": 30 for n in range(10)},
    }.items():
        seconds, x, y = 80_000, 1.0, 43.0
        for _ in range(num_points):
            seconds += rng.choice([60, 60, 60, 120, 1800] + [1801] * (icao24 != "hot"))
            x = x + rng.choice([0, 0.03125, 0.0625])
            y = y + rng.choice([0, 0, 0.03125, -0.03125])
            rows.append(
                state(
                    icao24,
                    at(seconds=seconds),
                    longitude=x + 3 * (rng.random() < 0.2),
                    latitude=y,
                )
            )
    return rows + [
        state("hot", at(2, minute), longitude=minute / 32) for minute in range(50)
    ]


POINTS = generate_track_points()
IGNORED_STATES = [
    state("hot", callsign="  "),
    state("hot", at(1), on_ground=True),
    state(None),
    state(latitude=None),
]


def iter_flight_tracks():
    for points in group_by_key(POINTS, lambda row: row["icao24"]).values():
        points_by_time = {point["time_position"]: point for point in points}
        yield from (
            [points_by_time[time] for time in session]
            for session in runs(points_by_time, 1800)
        )


def douglas_peucker(line):
    def distance_to_segment(point):
        (ax, ay), (bx, by), (x, y) = (
            (row["longitude"], row["latitude"]) for row in (line[0], line[-1], point)
        )
        fraction = ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / (
            (bx - ax) ** 2 + (by - ay) ** 2 or 1
        )
        fraction = min(1, max(0, fraction))
        return math.hypot(x - ax - fraction * (bx - ax), y - ay - fraction * (by - ay))

    farthest_index = max(
        range(1, len(line) - 1),
        key=lambda i: distance_to_segment(line[i]),
        default=None,
    )
    if farthest_index is None or distance_to_segment(line[farthest_index]) <= 0.02:
        return line[:1] + line[1:][-1:]
    return douglas_peucker(line[: farthest_index + 1])[:-1] + douglas_peucker(
        line[farthest_index:]
    )


def test_simplify_tracks_matches_recursive_douglas_peucker(spark, either_method):
    simplified_df = simplify.simplify_tracks(
        make_flights_df(spark, POINTS * 2 + IGNORED_STATES)
    )
    assert count_occurrences(
        simplified_df, "icao24", "start_time", "time_position"
    ) == Counter(
        (point["icao24"], line[0]["time_position"], point["time_position"])
        for line in iter_flight_tracks()
        for point in douglas_peucker(line)
    )


def test_simplify_tracks_matches_douglas_peucker_on_full_dataset(spark, data_dir):
    lines = run_sql(movement.FLIGHT_POINT_LISTS_SQL, data_dir)["points"].to_pylist()
    expected = pa.Table.from_pylist(
        [point for line in lines for point in douglas_peucker(line)]
    )
    assert_same_rows(
        movement.simplify_tracks(spark, data_dir).select(*expected.column_names),
        expected,
    )


def test_despike_computes_speed_from_last_accepted_point(spark, either_method):
    expected = {}
    for last_accepted, *remaining_points in iter_flight_tracks():
        expected[last_accepted["icao24"], last_accepted["time_position"]] = None, True
        for point in remaining_points:
            speed = (
                haversine_distance_m(last_accepted, point)
                / (
                    point["time_position"] - last_accepted["time_position"]
                ).total_seconds()
            )
            expected[point["icao24"], point["time_position"]] = (
                pytest.approx(speed),
                speed <= 400,
            )
            last_accepted = point if speed <= 400 else last_accepted
    flagged_rows = collect_records(
        despike.despike_tracks(make_flights_df(spark, POINTS * 2 + IGNORED_STATES))
    )
    assert {
        (row["icao24"], row["time_position"]): (row["speed_mps"], row["accepted"])
        for row in flagged_rows
    } == expected


def test_dedupe_positions_keeps_first_duplicate_in_sort_order(spark):
    rows = [
        state(callsign="B"),
        state(callsign=None),
        state(fetch_time=at(1)),
        state(latitude=None, fetch_time=at(2)),
    ]
    deduped_df = tracks.dedupe_positions(make_flights_df(spark, rows))
    assert count_occurrences(deduped_df, "callsign", "copies", "last_fetch_time") == {
        (None, 3, at(1)): 1
    }


def test_track_lines_are_exported_as_geojson_partitioned_by_start_date(spark, tmp_path):
    rows = [
        state("a", at(23, 50), longitude=1.0),
        state("a", at(24), callsign=" abc123"),
        state("single"),
    ]
    lines_df = tracks.track_lines(make_flights_df(spark, rows))
    geojson.write_line_features(lines_df, str(tmp_path))
    (path,) = tmp_path.glob("start_date=2025-04-11/*.json")
    feature = json.loads(path.read_text())
    assert feature["type"] == "Feature"
    assert feature["geometry"] == {
        "type": "LineString",
        "coordinates": [[1.0, 43.6], [1.35, 43.6]],
    }
    assert collect_records(
        geojson.read_line_features(spark, str(tmp_path))
    ) == collect_records(lines_df)


def test_resampling_interpolates_only_across_short_gaps(spark):
    rows = [
        state(time=at(0, minute), longitude=float(minute)) for minute in (4, 14, 45)
    ]
    rows[0]["baro_altitude"] = None
    resampled_df = tracks.resample_tracks(make_flights_df(spark, rows))
    assert count_occurrences(
        resampled_df, "grid_time", "longitude", "baro_altitude", "interpolated"
    ) == Counter(
        [
            (at(0, 5), 5.0, None, True),
            (at(0, 10), 10.0, None, True),
            (at(0, 45), 45.0, 9000.0, False),
        ]
    )


def test_airport_movements_flows_and_turnaround_times(spark):
    positions = [
        (0.5, True),
        (2.0, False),
        (3.0, None),
        (5.5, True),
        (5.5, True),
        (7.0, False),
        (9.0, True),
    ]
    rows = [
        state(time=at(23, 10 * n), longitude=x, on_ground=on_ground)
        for n, (x, on_ground) in enumerate(positions)
    ]
    zone_specs = [
        (7, "airport", 0, 1),
        (3, "airport", 5, 6),
        (4, "airport", 5, 7),
        (1, "sector", 0, 10),
    ]
    zone_rows = [
        {"zone_id": n, "zone_kind": kind, "wkt": box_wkt(west, 43, east, 44)}
        for n, kind, west, east in zone_specs
    ]
    movements_df = airports.detect_airport_movements(
        make_flights_df(spark, rows), make_df(spark, "airspace_zones", zone_rows)
    )
    assert count_occurrences(
        movements_df, "movement_time", "movement", "zone_id"
    ) == Counter(
        [
            (at(23, 10), "takeoff", 7),
            (at(23, 30), "landing", 3),
            (at(23, 50), "takeoff", 3),
            (at(24), "landing", None),
        ]
    )
    assert count_occurrences(airports.compute_airport_flows(movements_df)) == {
        (7, 3, 1, 1, 1200.0): 1
    }
    assert count_occurrences(airports.compute_turnaround_times(movements_df)) == {
        (3, 1, 1200.0, 1200.0, 1200.0): 1
    }


def test_hotspots_merge_diagonally_adjacent_cells(spark):
    addresses_by_cell = {(-1, 1): "abc", (0, 0): "abd", (1, 0): "ab", (2, 0): "abc"}
    rows = [
        state(
            icao24,
            longitude=(x + 0.5) / 1024,
            latitude=(y + 0.5) / 1024,
            on_ground=True,
        )
        for (x, y), addresses in addresses_by_cell.items()
        for icao24 in addresses
    ]
    hotspots_df = airports.find_ground_hotspots(make_flights_df(spark, rows))
    assert count_occurrences(
        hotspots_df, "cell_x", "cell_y", "cells", "nombre_avions_uniques"
    ) == {(-1, 1, 2, 4): 1, (2, 0, 1, 3): 1}
