"""Tests for zone boundaries and spatial joins."""

import logging
import math
from collections import Counter
from datetime import date, datetime, timezone

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.functions.rings import (
    EDGE_TOLERANCE,
    Ring,
    InvalidRingError,
    unit_vectors,
)
from skytally.operators import zone_traffic
from skytally.operators.zone_checks import validate_zones, report_invalid_zones
from skytally.operators.zones import ZoneIndex
from skytally.session import TARGET_PARTITION_ROWS, overridden
from tests.builders import (
    at,
    count_occurrences,
    box_wkt,
    make_flights_df,
    make_df,
    state,
)
from tests.jobs import stage_widths

# U-shaped polygon open to the north, with clockwise winding and irregular whitespace.
U_SHAPE = " polygon ( (0 0,0 3, 1 3, 1 1, 2 1, 2 3, 3  3, 3 0, 0 0 ))"


def make_zones_df(spark, *polygons, **attributes):
    rows = [
        {"zone_id": zone_id, "wkt": wkt, **attributes}
        for zone_id, wkt in enumerate(polygons, 1)
    ]
    return make_df(spark, "airspace_zones", rows)


def path(icao24, *positions, step_minutes=10):
    return [
        state(icao24, at(0, step_minutes * n), longitude=x, latitude=y)
        for n, (x, y) in enumerate(positions)
    ]


@pytest.mark.parametrize(
    "wkt, problem",
    [
        (None, "missing"),
        ("POLYGON EMPTY", "not_one_ring"),
        ("see the chart", "not_one_ring"),
        ("POLYGON((0 0, 9 0, 0 9, 0 0), (1 1, 2 1, 1 2, 1 1))", "not_one_ring"),
        ("POLYGON((0 0, 1 0, 1 91, 0 0))", "out_of_range"),
        ("POLYGON((0 0, 1 0, 1 1, 0 1))", "open_ring"),
        ("POLYGON((0 0, 1 0, 1 0, 0 0))", "too_few_corners"),
        ("POLYGON((0 0, 1 1, 1 0, 0 1, 0 0))", "self_crossing"),
    ],
)
def test_invalid_polygons_are_rejected_with_reason(spark, wkt, problem):
    assert count_occurrences(
        validate_zones(make_zones_df(spark, wkt)), "corners", "problem"
    ) == {(None, problem): 1}
    with pytest.raises(InvalidRingError, match=problem):
        Ring.from_wkt(wkt)


@settings(deadline=None, derandomize=True, database=None, max_examples=150)
@given(
    st.floats(-180, 180),
    st.floats(-89.9, 89.9),
    st.sampled_from([1e-4, 0.01, 0.5]),
    st.integers(0, 2**32),
)
def test_strips_cover_zone_without_gaps_or_overlaps(longitude, latitude, size, seed):
    """Compare with ray casting in the gnomonic projection, which is exact because great circles map to lines."""
    rng = np.random.default_rng(seed)
    centre = unit_vectors(longitude, latitude)
    east_vector = unit_vectors(longitude + 90, 0)

    def project_to_sphere(points):
        x, y, z = (
            centre
            + np.outer(points.real, east_vector)
            + np.outer(points.imag, np.cross(centre, east_vector))
        ).T
        return np.degrees(np.arctan2(y, x)), np.degrees(np.arctan2(z, np.hypot(x, y)))

    num_vertices = rng.integers(5, 30)
    angles = (
        (np.arange(num_vertices) + rng.uniform(0, 0.9, num_vertices))
        * math.tau
        / num_vertices
        * rng.choice([-1, 1])
    )
    vertices = size * rng.uniform(0.1, 1, num_vertices) * np.exp(1j * angles)
    vertices = np.append(vertices, vertices[0])
    points = size * (rng.uniform(-1, 1, 200) + 1j * rng.uniform(-1, 1, 200))
    a = vertices[:-1, None] - points
    b = vertices[1:, None] - points
    crossings = ((a.imag > 0) != (b.imag > 0)) & (
        (a.conj() * b).imag * (b.imag - a.imag) > 0
    )

    wkt = (
        "POLYGON(("
        + ", ".join(f"{x} {y}" for x, y in zip(*project_to_sphere(vertices)))
        + "))"
    )
    strips, (lon, lat) = Ring.from_wkt(wkt).strips(), project_to_sphere(points)
    west, east, south, north = strips.T[:4, :, None]
    point_vectors = unit_vectors(lon, lat).T
    in_strip = (west <= lon) & (lon <= east) & (south <= lat) & (lat <= north)
    in_strip &= (strips[:, 4:7] @ point_vectors >= -EDGE_TOLERANCE) & (
        strips[:, 7:] @ point_vectors <= EDGE_TOLERANCE
    )
    assert (in_strip.sum(axis=0) == crossings.sum(axis=0) % 2).all()


def test_spatial_join_returns_one_row_per_containing_zone(spark, either_method):
    polar_wkt = "POLYGON((0 88, 120 88, -120 88, 0 88))"
    index = ZoneIndex(
        make_zones_df(
            spark,
            U_SHAPE,
            box_wkt(0.5, 0, 1.5, 2),
            box_wkt(179, -1, -179, 1),
            polar_wkt,
            None,
        )
    )
    expected = {
        (0.2, 2.5): [1],
        (1.7, 2.0): [],
        (1.2, 1.5): [2],
        (1.0, 0.5): [1, 2],
        (1.0, 1.0): [1, 2],
        (2.5, 0.0): [1],
        (3.0, 3.0): [1],
        (180.0, 0.0): [3],
        (-180.0, 0.0): [3],
        (-179.5, 0.5): [3],
        (178.0, 0.0): [],
        (77.0, 90.0): [4],
        (60.0, 88.5): [],
        (360.2, 2.5): [],
        (None, 2.5): [],
    }
    matched_df = index.locate(
        make_df(spark, "longitude double, latitude double", expected)
    )
    assert count_occurrences(matched_df) == Counter(
        (*position, zone_id)
        for position, zone_ids in expected.items()
        for zone_id in zone_ids
    )


def test_all_invalid_zones_are_reported(spark, caplog, tmp_path):
    zones_df = make_zones_df(spark, U_SHAPE, "POLYGON EMPTY")
    assert count_occurrences(
        validate_zones(zones_df), "zone_id", "corners", "problem"
    ) == {(1, 8, None): 1, (2, None, "not_one_ring"): 1}
    with caplog.at_level(logging.WARNING):
        report_df = report_invalid_zones(
            make_zones_df(spark, U_SHAPE, *["POLYGON EMPTY"] * 25),
            str(tmp_path / "report"),
        )
    assert count_occurrences(report_df, "zone_id", "problem") == Counter(
        (zone_id, "not_one_ring") for zone_id in range(2, 27)
    )
    assert "25 zones" in caplog.text and str(tmp_path) in caplog.text


def test_zone_visit_ends_on_exit_or_long_gap(spark):
    inside, outside = (0.5, 0.5), (1.5, 2.0)
    rows = path("a", inside, inside, outside, inside) + path(
        "b", inside, inside, step_minutes=31
    )
    visits_df = zone_traffic.zone_visits(
        make_flights_df(spark, rows * 2), make_zones_df(spark, U_SHAPE)
    )
    assert count_occurrences(
        visits_df, "icao24", "entered_at", "dwell_s", "points"
    ) == Counter(
        [
            ("a", at(0), 600, 2),
            ("a", at(0, 30), 0, 1),
            ("b", at(0), 0, 1),
            ("b", at(0, 31), 0, 1),
        ]
    )


def test_zone_crossings_include_intersecting_legs_with_no_endpoint_inside(spark):
    observed_paths = [
        path("enters", (-1.0, 0.5), (0.5, 0.5)),
        path("hovers", (0.5, 0.5), (0.5, 0.5)),
    ]
    unobserved_paths = [
        path("crosses_twice", (-1.0, 2.0), (4.0, 2.0)),
        path("follows_an_edge", (0.0, -1.0), (0.0, 4.0)),
        path("jumps", (-60.0, 0.5), (60.0, 0.5)),
    ]
    excluded_paths = [
        path("in_the_opening", (1.5, 4.0), (1.5, 1.5)),
        path("opposite_side", (179.0, -2.0), (-176.0, -2.0)),
        path("lost_for_too_long", (-1.0, 2.0), (4.0, 2.0), step_minutes=31),
    ]
    crossings_df = zone_traffic.zone_crossings(
        make_flights_df(
            spark, sum(observed_paths + unobserved_paths + excluded_paths, [])
        ),
        make_zones_df(spark, U_SHAPE),
    )
    assert count_occurrences(crossings_df) == {(1, date(2025, 4, 11), 5, 3, 5): 1}


@pytest.mark.parametrize("aircraft, tasks", [(40, 8), (80, 16)])
def test_zone_crossings_parallelism_scales_with_leg_count(spark, aircraft, tasks):
    flights_df = make_flights_df(
        spark,
        [row for n in range(aircraft) for row in path(str(n), (-1.0, 2.0), (4.0, 2.0))],
    )
    with overridden(spark, {TARGET_PARTITION_ROWS.key: 10}), stage_widths(
        spark
    ) as task_counts:
        crossings = count_occurrences(
            zone_traffic.zone_crossings(flights_df, make_zones_df(spark, U_SHAPE))
        )
    assert crossings == {(1, date(2025, 4, 11), aircraft, aircraft, aircraft): 1}
    assert max(task_counts) == tasks


def test_night_overflights_use_local_time_across_dst_transition(spark):
    def make_overflight(day, hour, minute, altitude=500.0):
        return state(
            time=datetime(2025, 3, day, hour, minute, tzinfo=timezone.utc),
            baro_altitude=altitude,
        )

    night_rows = [
        make_overflight(29, 21, 0),
        make_overflight(30, 3, 59, 1000.0),
        make_overflight(30, 20, 0),
    ]
    excluded_rows = [
        make_overflight(29, 20, 59),
        make_overflight(30, 4, 0),
        make_overflight(29, 23, 0, 1000.1),
    ]
    noise_zones_df = make_zones_df(
        spark, box_wkt(1, 43, 2, 44), zone_kind="noise", ceiling_m=1000.0
    )
    overflights_df = zone_traffic.night_overflights(
        make_flights_df(spark, night_rows + excluded_rows), noise_zones_df
    )
    assert count_occurrences(overflights_df, "night_of", "state_rows") == {
        (date(2025, 3, 29), 2): 1,
        (date(2025, 3, 30), 1): 1,
    }
