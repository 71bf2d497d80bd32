"""Edge-case tests for reports, using small inputs and hand-computed expected results."""

import math
from collections import Counter
from datetime import date, datetime, timezone

import pytest

from skytally.operators import (
    airports,
    filters,
    kpis,
    monitoring,
    register,
    series,
    tracks,
    zone_traffic,
)
from skytally.operators.snapshots import parse_snapshots
from tests.builders import (
    at,
    count_occurrences,
    box_wkt,
    make_flights_df,
    make_df,
    collect_records,
    make_snapshot_json,
    state,
)

DAY = date(2025, 4, 11)
NEXT_DAY = date(2025, 4, 12)
ONE_DEGREE_M = pytest.approx(6_371_008.8 * math.pi / 180)
HOME_ZONE_WKT = box_wkt(1, 43, 2, 44)


def make_zones_df(spark, *rows):
    return make_df(spark, "airspace_zones", rows)


def make_flows_df(spark, *rows):
    schema = "origin_zone_id bigint, destination_zone_id bigint, trips bigint, nombre_avions_uniques bigint"
    return make_df(spark, schema, rows)


def collect_sorted(df, *sort_columns):
    return [tuple(row.values()) for row in collect_records(df.orderBy(*sort_columns))]


def test_country_share(spark):
    countries = {
        "a": "A",
        "b": "A",
        "c": "B",
        "d": "B",
        "e": " A",
        "f": "",
        "g": None,
        None: "C",
    }
    rows = [
        state(icao24, at(hour), origin_country=country)
        for icao24, country in countries.items()
        for hour in (0, 23)
    ]
    assert count_occurrences(
        kpis.country_share(
            make_flights_df(spark, [*rows, state("a", at(24), origin_country="B")])
        )
    ) == Counter(
        [
            (DAY, "A", 2, 0.4, 1),
            (DAY, "B", 2, 0.4, 1),
            (DAY, " A", 1, 0.2, 3),
            (NEXT_DAY, "B", 1, 1.0, 1),
        ]
    )


def test_density_grid(spark):
    negative_position = {"longitude": -0.01, "latitude": 0.125, "baro_altitude": -1.0}
    rows = [state("a", velocity=10.0, **negative_position)] * 2 + [
        state(None, velocity=40.0, **negative_position)
    ]
    rows += [
        state(longitude=180.0, latitude=-90.0, baro_altitude=1000.0, velocity=None)
    ]
    rows += [state(on_ground=None), state(baro_altitude=None), state(latitude=90.1)]
    assert count_occurrences(kpis.density_grid(make_flights_df(spark, rows))) == {
        (-1, 1, -1, 3, 1, 20.0): 1,
        (1440, -720, 1, 1, 1, None): 1,
    }


def test_traffic_rollup(spark):
    rows = [
        state("a", origin_country="A"),
        state("a", at(1), origin_country="A"),
        state(None, origin_country=""),
    ]
    month_start = datetime(2025, 4, 1, tzinfo=timezone.utc)
    assert count_occurrences(
        kpis.traffic_rollup(
            make_flights_df(spark, [*rows, state("b", origin_country=None)])
        )
    ) == Counter(
        [
            ("hour", at(0), "", 3, 2),
            ("hour", at(0), "A", 1, 1),
            ("hour", at(1), "", 1, 1),
            ("hour", at(1), "A", 1, 1),
        ]
        + [
            ("day", at(0), "", 4, 2),
            ("day", at(0), "A", 2, 1),
            ("month", month_start, "", 4, 2),
            ("month", month_start, "A", 2, 1),
        ]
    )


def test_traffic_alerts(spark):
    baseline_counts = [1, 9, 4, 0, 4, 5, 30]
    last_day_counts = [1, 2, 8, 9]
    counts_by_hour = {
        24 * day + hour: count
        for day, count in enumerate(baseline_counts)
        for hour in range(4)
    }
    counts_by_hour |= {168 + hour: count for hour, count in enumerate(last_day_counts)}
    rows = [
        state(str(i), at(hour))
        for hour, count in counts_by_hour.items()
        for i in range(count)
    ]
    assert count_occurrences(
        series.traffic_alerts(make_flights_df(spark, rows))
    ) == Counter(
        [
            (at(168), 1, 4, "low"),
            (at(169), 2, 4, "normal"),
            (at(170), 8, 4, "normal"),
            (at(171), 9, 4, "high"),
        ]
    )


def test_airline_traffic_daily(spark):
    callsigns = [
        ("a", " abc1 "),
        ("A", "ABC1"),
        (None, "ABC2X"),
        ("c", "XYZ9"),
        ("d", "TWO2"),
    ]
    callsigns += [("e", "ABCD1"), ("e", "AB12"), ("e", "ÄBC1"), ("e", None)]
    flights_df = make_flights_df(
        spark, [state(icao24, callsign=callsign) for icao24, callsign in callsigns]
    )
    airlines_df = make_df(spark, "airlines", [("ABC", "Same Air"), ("TWO", "Same Air")])
    assert count_occurrences(
        register.airline_traffic_daily(flights_df, airlines_df)
    ) == Counter(
        [
            (DAY, "ABC", "Same Air", 2, 2),
            (DAY, "TWO", "Same Air", 1, 1),
            (DAY, "XYZ", None, 1, 1),
        ]
    )


def test_trajectory_legs(spark):
    rows = [
        state("a", at(0), latitude=0.0),
        state("a", at(0), latitude=5.0),
        state("a", at(0, 1), latitude=91.0),
    ]
    rows += [state("a", at(0, 0, 1), latitude=1.0, baro_altitude=8990.0), state("b")]
    rows += [state("a", at(72, 0, 1), latitude=1.0, baro_altitude=None)]
    assert collect_sorted(
        tracks.trajectory_legs(make_flights_df(spark, rows)), "time_position"
    ) == [
        ("a", at(0, 0, 1), at(0), 1, ONE_DEGREE_M, ONE_DEGREE_M, -10.0),
        ("a", at(72, 0, 1), at(0, 0, 1), 72 * 3600, 0.0, 0.0, None),
    ]


def test_flight_segments(spark):
    rows = [
        state("a", at(23, 45), latitude=0.0, callsign="abc123"),
        state("a", at(24), on_ground=True),
        state("a", at(24, 5), callsign="  "),
        state("a", at(24, 15), latitude=1.0, baro_altitude=None),
        state("a", at(24, 45, 1), baro_altitude=None),
    ]
    assert collect_sorted(
        tracks.flight_segments(make_flights_df(spark, rows * 2)), "start_time"
    ) == [
        ("a", "ABC123", at(23, 45), at(24, 15), 2, ONE_DEGREE_M, 9000.0),
        ("a", "ABC123", at(24, 45, 1), at(24, 45, 1), 1, 0.0, None),
    ]


def test_emergency_episodes(spark):
    squawk_events = [
        (0, "7700", 900.0),
        (0, "7700", 800.0),
        (600, "1000", 1.0),
        (900, "7600", None),
        (1800, "7700", None),
    ]
    squawk_events += [(3601, "7700", 5.0), (3601, "7700 ", 1.0)]
    rows = [
        state("a", at(seconds=second), squawk=code, baro_altitude=altitude)
        for second, code, altitude in squawk_events
    ]
    assert collect_sorted(
        tracks.emergency_episodes(
            make_flights_df(spark, [*rows, state(None, squawk="7500")])
        ),
        "start_time",
    ) == [
        ("a", "7700", at(0), at(0, 30), 2, 800.0),
        ("a", "7600", at(0, 15), at(0, 15), 1, None),
        ("a", "7700", at(1, 0, 1), at(1, 0, 1), 1, 5.0),
    ]


def test_zones_hourly(spark):
    zones_df = make_zones_df(
        spark,
        (1, "wide", None, 0.0, HOME_ZONE_WKT),
        (2, None, None, None, box_wkt(2, 43, 3, 44)),
        (3,),
    )
    # The southern edge is a great-circle arc that curves north, so (1.5, 43.0) is outside the zone.
    rows = [state("a")] * 2 + [
        state(None, longitude=2.0),
        state("b", longitude=1.5, latitude=43.0),
    ]
    assert count_occurrences(
        zone_traffic.zones_hourly(make_flights_df(spark, rows), zones_df)
    ) == Counter([(1, "wide", at(0), 3, 1), (2, None, at(0), 1, 0)])


def test_zone_fleet_mix(spark):
    flights_df = make_flights_df(
        spark, map(state, ["aaa", " AAA", "bbb", "ccc", "ddd", " ", None])
    )
    register_rows = [
        (1, "AAA", None, "NEW", None, at(0)),
        (2, "aaa", None, "OLD"),
        (3, "bbb", None, "BARE"),
        (4, "ccc"),
    ]
    types_df = make_df(
        spark,
        "aircraft_types",
        [("NEW", None, None, "widebody"), ("OLD", None, None, "light"), ("BARE",)],
    )
    zones_df = make_zones_df(spark, (1, None, None, 0.0, HOME_ZONE_WKT))
    fleet_mix_df = zone_traffic.zone_fleet_mix(
        flights_df,
        zones_df,
        make_df(spark, "aircraft_register", register_rows),
        types_df,
    )
    assert count_occurrences(fleet_mix_df) == {
        (1, "widebody", 1, 0.25): 1,
        (1, "unknown", 3, 0.75): 1,
    }


def test_restricted_zone_entries(spark):
    zones_df = make_zones_df(
        spark,
        (1, None, "restricted", 9000.0, HOME_ZONE_WKT),
        (2, None, "noise", None, HOME_ZONE_WKT),
    )
    rows = [
        state("a"),
        state("a", at(0, 30), baro_altitude=50.0),
        state("a", at(1, 0, 1)),
    ]
    rows += [
        state("above", baro_altitude=9000.1),
        state("parked", on_ground=True),
        state(None),
    ]
    assert count_occurrences(
        zone_traffic.restricted_zone_entries(make_flights_df(spark, rows * 2), zones_df)
    ) == Counter(
        [
            (1, "a", at(0), at(0, 30), 2, 50.0),
            (1, "a", at(1, 0, 1), at(1, 0, 1), 1, 9000.0),
        ]
    )


def test_sector_load(spark):
    observations = [
        ("a", 0),
        ("a", 598),
        ("b", 603),
        ("b", 604),
        (None, 600),
        ("c", 1200),
        ("d", 1200),
        ("e", 3599),
    ]
    flights_df = make_flights_df(
        spark, [state(icao24, at(seconds=second)) for icao24, second in observations]
    )
    assert count_occurrences(
        zone_traffic.sector_load(
            flights_df, make_zones_df(spark, (1, None, "sector", None, HOME_ZONE_WKT))
        )
    ) == Counter([(1, at(0), 3, 2, at(0, 10)), (1, at(1), 1, 1, at(1))])


def test_peak_hours(spark):
    rows = [
        state(str(i), at(hour))
        for hour, count in enumerate([1, 2, 1, 3, 2, 1])
        for i in range(count)
    ]
    zones_df = make_zones_df(
        spark,
        (1, None, "airport", 0.0, HOME_ZONE_WKT),
        (2, None, "sector", None, HOME_ZONE_WKT),
    )
    rows += [state("0", at(5)), state(None, at(5))]
    assert count_occurrences(
        zone_traffic.peak_hours(make_flights_df(spark, rows), zones_df)
    ) == Counter(
        [
            (1, 1, at(3), 3),
            (1, 2, at(1), 2),
            (1, 3, at(4), 2),
            (1, 4, at(0), 1),
            (1, 5, at(2), 1),
        ]
    )


def test_airport_pagerank(spark):
    # Both destinations are dangling nodes, so the hub's score h solves h = 0.05 + 0.85 * (1 - h) / 3.
    hub_score = 1 / 3.85
    assert collect_sorted(
        airports.compute_airport_pagerank(
            make_flows_df(spark, (1, 2, 3, 1), (1, 3, 1, 1), (4, 4, 9, 1))
        ),
        "zone_id",
    ) == [
        (1, 0, 4, pytest.approx(hub_score)),
        (2, 3, 0, pytest.approx(hub_score * (1 + 0.85 * 0.75))),
        (3, 1, 0, pytest.approx(hub_score * (1 + 0.85 * 0.25))),
    ]


def test_airport_connections(spark):
    diamond_edges = [
        (origin, destination, 2, 2)
        for origin, destination in [(1, 3), (1, 2), (2, 4), (3, 4), (4, 4)]
    ]
    assert count_occurrences(
        airports.find_airport_connections(
            make_flows_df(spark, *diamond_edges, (1, 4, 9, 1))
        )
    ) == Counter([(1, 2, 1, 2), (1, 3, 1, 3), (2, 4, 1, 4), (3, 4, 1, 4), (1, 4, 2, 2)])


def test_landing_hours(spark):
    polls = [
        (at(6, 0, 2.9), make_snapshot_json(at(5, 59, 58), "a", "b")),
        (at(6, 59), make_snapshot_json(at(5))),
        (at(6), make_snapshot_json(at(8), "a")),
        (at(6), "null"),
    ]
    parsed_df = parse_snapshots(
        make_df(spark, "landed_at timestamp, body string", polls), "body"
    )
    assert count_occurrences(monitoring.landing_hours(parsed_df)) == Counter(
        [
            (at(6), at(5), "2025/04/11/06", 2, 2, 7140, False),
            (at(6), at(8), "2025/04/11/06", 1, 1, -7200, True),
        ]
    )


def test_filter_by_bbox(spark):
    inside = [(1.2, 43.4), (1.7, 43.8), (1.45, 43.4), (1.45, 43.4)]
    outside = [(1.45, 43.80001), (1.19999, 43.6), (None, 43.6), (1.45, None)]
    flights_df = make_flights_df(
        spark, [state(longitude=x, latitude=y) for x, y in inside + outside]
    )
    assert count_occurrences(
        filters.filter_by_bbox(flights_df), "longitude", "latitude"
    ) == Counter(inside)
