"""Tests for trips, recurring flights and runway usage, using synthetic flights between airports on the equator."""

import random
from collections import Counter

import pytest

from skytally.operators import airports, trips
from skytally.plans.reports import store_trip_logbook
from tests.builders import (
    at,
    count_occurrences,
    box_wkt,
    make_flights_df,
    make_df,
    collect_records,
    state,
)

METRES_PER_DEGREE = 111_195.08


@pytest.fixture
def zones(spark):
    rows = [
        (zone_id, None, "airport", None, box_wkt(x - 0.1, -0.1, x + 0.1, 0.1))
        for zone_id, x in ((1, 0), (2, 2))
    ]
    return make_df(spark, "airspace_zones", rows)


def make_point(icao24, time, longitude, on_ground=False, **overrides):
    return state(
        icao24,
        time,
        longitude=float(longitude),
        latitude=0.0,
        on_ground=on_ground,
        **overrides,
    )


def test_logbook_tracks_trips_across_gaps_and_midnight(spark, zones, tmp_path):
    def make_overnight_trip(icao24, landing_time):
        return [
            make_point(icao24, at(23, 20), 0, True, callsign="zzz9"),
            make_point(icao24, at(23, 50), 1, callsign="AAA1"),
            make_point(icao24, at(26), 1.5, None),
            make_point(icao24, at(29, 40), 3, callsign="ZZZ9 "),
            make_point(icao24, landing_time, 2, True, callsign=" "),
        ]

    short_trip = [
        make_point("c", at(23, 55), 0, True),
        make_point("c", at(24), 1, callsign="AAA1"),
        make_point("c", at(24, 5), 1, True),
    ]
    short_trip[2]["callsign"] = None
    flights_df = make_flights_df(
        spark,
        2
        * [
            *make_overnight_trip("A", at(29, 50)),
            *make_overnight_trip("b", at(29, 50, 1)),
            *short_trip,
        ],
    )
    register_df = make_df(spark, "aircraft_register", [(1, "a", "THEN")])
    changes_df = make_df(
        spark, "register_changes", [(1, at(25), "upsert", "a", "LATER")]
    )
    for _ in range(2):
        logbook_df = store_trip_logbook(
            flights_df, zones, register_df, changes_df, tmp_path
        )
    one_degree_m, two_degrees_m, four_degrees_m = (
        pytest.approx(degrees * METRES_PER_DEGREE) for degrees in (1, 2, 4)
    )
    assert [
        tuple(row.values()) for row in collect_records(logbook_df.orderBy("icao24"))
    ] == [
        (
            "A",
            at(23, 50),
            at(29, 50),
            1,
            2,
            "ZZZ9",
            four_degrees_m,
            two_degrees_m,
            "THEN",
            None,
            None,
        ),
        (
            "c",
            at(24),
            at(24, 5),
            1,
            None,
            "AAA1",
            one_degree_m,
            one_degree_m,
            None,
            None,
            None,
        ),
    ]
    assert {partition_dir.name for partition_dir in tmp_path.glob("*/*/day=*")} == {
        "day=11",
        "day=12",
    }


def test_usual_departure_is_circular_median_of_departure_times(spark):
    rng = random.Random(0)
    departures = {
        f"S{i}": rng.choices(range(0, 86400, 3600), k=rng.randint(3, 9))
        for i in range(60)
    }
    departures["MIDNIGHT"] = [85800, 600, 85800, 600]
    rows = [
        (callsign, 1, 1, at(24 * day, 0, second))
        for callsign in departures
        for day, second in enumerate(departures[callsign])
    ]
    rows += [("TWO_DAYS", 1, 2, at(hour)) for hour in (1, 2, 25)]
    rows += [("NOWHERE", 1, None, at(24 * day)) for day in range(5)]
    schema = "callsign string, origin_zone_id bigint, destination_zone_id bigint, takeoff_time timestamp"
    actual = {
        row["callsign"]: row
        for row in collect_records(
            trips.recurring_flights(make_df(spark, schema, rows))
        )
    }
    assert actual.keys() == departures.keys()
    assert tuple(actual["MIDNIGHT"].values())[3:] == (4, 4, [1, 5, 6, 7], 600, 600.0)
    for callsign, seconds in departures.items():
        total_deviation, median = min(
            (sum(min((a - b) % 86400, (b - a) % 86400) for b in seconds), a)
            for a in seconds
        )
        assert (
            actual[callsign]["usual_departure_s"],
            actual[callsign]["mean_deviation_s"],
        ) == (median, total_deviation / len(seconds))


def test_runway_detection_requires_valid_true_track_at_same_airport(spark, zones):
    climb_points = [
        (0.05, 4.9),
        (0.05, 355.0),
        (0.1, 360.0),
        (0.05, 5.0),
        (0.05, 360.1),
        (0.05, None),
        (2, 90.0),
        (1, 90.0),
    ]
    rows = [make_point(str(i), at(1), 0, True) for i in range(len(climb_points))]
    rows += [
        make_point(str(i), at(1, 10), x, true_track=track)
        for i, (x, track) in enumerate(climb_points)
    ]
    rows += [
        make_point("in", at(1), 0.05, true_track=14.9),
        make_point("in", at(1, 30), 0, True),
    ]
    usage_df = airports.compute_runway_usage(make_flights_df(spark, rows * 2), zones)
    assert count_occurrences(usage_df.drop("traffic_date")) == Counter(
        [(1, 36, 3, 0), (1, 1, 1, 1), (1, 0, 4, 0)]
    )
