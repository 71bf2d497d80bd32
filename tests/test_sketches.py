"""Check that approximate results match exact results within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from skytally.operators import sketches
from skytally.plans.reports import store_aircraft_sketches
from skytally.queries import dashboard
from tests.brute_force import group_by_key
from tests.builders import (
    at,
    count_occurrences,
    make_flights_df,
    make_df,
    collect_records,
    state,
)
from tests.comparison import run_sql


def test_stored_sketches_count_distinct_aircraft_per_period(spark, tmp_path):
    rows = [
        state(address, at(hour))
        for address in ("a", "A", "", None)
        for hour in (0, 1, 24)
    ] + [state(None, at(2))]
    sketches_df = store_aircraft_sketches(make_flights_df(spark, rows), tmp_path).read()
    assert count_occurrences(sketches.roll_up_sketches(sketches_df)) == Counter(
        [("hour", at(hour), 3, 3) for hour in (0, 1, 24)]
        + [("day", at(0), 6, 3), ("day", at(24), 3, 3), ("month", at(-240), 9, 3)]
    )


def test_approx_aircraft_counts_are_close_to_exact_rollup(spark, data_dir):
    totals_sql = f"FROM ({dashboard.TRAFFIC_ROLLUP_SQL}) WHERE origin_country = '' AND nombre_avions_uniques > 0"
    period_totals = run_sql(totals_sql, data_dir).to_pylist()
    exact_counts = {
        (row["period"], row["period_start"]): row["nombre_avions_uniques"]
        for row in period_totals
    }
    estimates = count_occurrences(
        dashboard.approx_unique_rollup(spark, data_dir),
        "period",
        "period_start",
        "approx_aircraft",
    )
    approx_counts = {
        (period, start.replace(tzinfo=None)): count
        for period, start, count in estimates
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_quantiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(1)
    altitudes = sorted([rng.expovariate(1e-3) for _ in range(5000)] + [1e30] * 20)
    rows = [state(baro_altitude=altitude) for altitude in altitudes] + [
        state(on_ground=True),
        state(velocity=None),
    ]
    quantiles = {
        row["metric"]: row
        for row in collect_records(
            sketches.metric_quantiles(make_flights_df(spark, rows).repartition(4))
        )
    }
    assert quantiles["velocity"]["state_rows"] == len(altitudes)
    for column, probability in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
        value = quantiles["baro_altitude"][column]
        assert bisect_left(altitudes, value) < bisect_right(altitudes, value)
        assert bisect_right(altitudes, value) / len(altitudes) == pytest.approx(
            probability, abs=0.003
        )


def test_finds_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    heavy_hitters = {"000001": 30_000, "": 400, "just_enough": 210}
    counts = Counter(
        {
            **heavy_hitters,
            "too_few": 90,
            None: 5000,
            **{f"{n:06x}x": 1 for n in range(69_300)},
        }
    )
    df = make_df(
        spark, "icao24 string", [(address,) for address in counts.elements()]
    ).repartition(4)
    assert dict(
        count_occurrences(sketches.frequent_addresses(df)).keys()
    ) == pytest.approx(heavy_hitters, abs=100)


def test_map_sample_is_uniform_and_weights_sum_to_daily_totals(spark):
    busy_day = [state(f"a{n}", at(seconds=20 * n)) for n in range(4000)] + [
        state("copy", on_ground=True)
    ] * 2000
    quiet_day = [state("b", at(24))] * 3 + [state("nowhere", at(24), latitude=None)]
    sample_df = sketches.sample_map_points(
        make_flights_df(spark, busy_day + quiet_day), ["icao24", "fetch_time"]
    )
    busy_sample, quiet_sample = (
        rows
        for _, rows in sorted(
            group_by_key(
                collect_records(sample_df), lambda row: row["traffic_date"]
            ).items()
        )
    )
    assert [row["weight"] for row in busy_sample + quiet_sample] == [12.0] * 500 + [
        1.0
    ] * 3
    sample_counts = Counter(row["icao24"] for row in busy_sample)
    assert sample_counts.pop("copy") / 500 == pytest.approx(1 / 3, abs=0.08)
    assert set(sample_counts.values()) == {1}
    assert sum(
        row["fetch_time"] >= at(seconds=40_000) for row in busy_sample
    ) / 500 == pytest.approx(1 / 3, abs=0.08)
