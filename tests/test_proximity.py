"""Tests comparing grid-based proximity searches with brute force, including at a pole and across the antimeridian."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from skytally.operators import conflicts, encounters
from tests.brute_force import (
    haversine_distance_m,
    group_by_key,
    find_connected_components,
)
from tests.builders import (
    at,
    count_occurrences,
    make_flights_df,
    collect_records,
    state,
)


def generate_dense_traffic():
    rng, rows = random.Random(1), []
    areas = [
        ((1.0, 1.6), (43.4, 43.8)),
        ((179.8, 180.2), (-0.2, 0.2)),
        ((0, 360), (89.8, 90)),
    ]
    for minute, (lon_range, lat_range) in enumerate(areas):
        for address in ["shared"] * 20 + [f"a{n:02}" for n in range(50)]:
            position = {
                "longitude": (rng.uniform(*lon_range) + 180) % 360 - 180,
                "latitude": rng.uniform(*lat_range),
            }
            rows.append(
                state(
                    address,
                    at(0, minute),
                    baro_altitude=100.0 * rng.randint(-3, 12),
                    **position,
                )
            )
    return rows + rows[:30]


DENSE_TRAFFIC = generate_dense_traffic()
IGNORED_STATES = [
    state(None),
    state("parked", on_ground=True),
    state("unknown", on_ground=None),
    state(baro_altitude=None),
]
CLOSE_PAIRS = [
    (
        a["fetch_time"],
        *sorted([a["icao24"], b["icao24"]]),
        haversine_distance_m(a, b),
        height,
    )
    for a, b in combinations(DENSE_TRAFFIC, 2)
    if a["fetch_time"] == b["fetch_time"] and a["icao24"] != b["icao24"]
    if (height := abs(a["baro_altitude"] - b["baro_altitude"])) < 300
    and haversine_distance_m(a, b) <= 9260
]


def test_close_encounters_match_brute_force_pairs(spark, either_method):
    expected = {
        pair: pytest.approx((min(row[3] for row in rows), min(row[4] for row in rows)))
        for pair, rows in group_by_key(CLOSE_PAIRS, lambda row: row[:3]).items()
    }
    assert {
        row[:3]: row[3:]
        for row in count_occurrences(
            encounters.close_encounters(
                make_flights_df(spark, DENSE_TRAFFIC + IGNORED_STATES)
            )
        )
    } == expected


def test_encounter_groups_are_connected_components_of_close_pairs(spark, either_method):
    expected = []
    for time, pairs in group_by_key(CLOSE_PAIRS, lambda row: row[0]).items():
        components = find_connected_components([pair[1:3] for pair in pairs])
        sizes = Counter(components.values())
        expected += [
            (time, address, component_id, sizes[component_id])
            for address, component_id in components.items()
        ]
    assert count_occurrences(
        encounters.find_encounter_groups(
            make_flights_df(spark, DENSE_TRAFFIC + IGNORED_STATES)
        )
    ) == Counter(expected)


def test_address_conflicts_match_brute_force_near_distance_threshold(spark):
    rng, rows = random.Random(2), []
    for minute in range(40):
        for _ in range(12):
            angle = rng.uniform(0, math.tau)
            radius = rng.uniform(0.435, 0.455)
            position = {
                "longitude": radius * math.cos(angle),
                "latitude": radius * math.sin(angle),
            }
            rows.append(state("a", at(0, minute), **position))
    snapshots = group_by_key(rows, lambda row: row["fetch_time"])
    conflict_times = [
        time
        for time, states in snapshots.items()
        if any(haversine_distance_m(*pair) > 1e5 for pair in combinations(states, 2))
    ]
    assert 5 < len(conflict_times) < 35
    actual = collect_records(
        conflicts.find_shared_addresses(
            make_flights_df(spark, [*rows, state("b"), state("b", latitude=95.0)])
        )
    )
    assert [tuple(row.values()) for row in actual] == [
        ("a", 40, len(conflict_times), min(conflict_times), max(conflict_times))
    ]
