"""Edge-case tests for the KPI views and dashboard panels."""

from collections import Counter
from datetime import date

import pytest

from skytally.operators import filters, kpis, series, tracks
from skytally.operators.snapshots import with_partition_columns
from skytally.plans import views
from skytally.queries import dashboard
from skytally.sources.dataset import register_table
from tests.builders import (
    at,
    count_occurrences,
    make_flights_df,
    collect_records,
    state,
)
from tests.comparison import assert_same_rows, run_sql

VIEWS = {
    "vw_unique_aircraft_per_hour": (
        dashboard.UNIQUE_AIRCRAFT_HOURLY_SQL,
        "nombre_avions_uniques",
    ),
    "vw_aircraft_count_by_origin_hourly": (
        dashboard.AIRCRAFT_BY_ORIGIN_HOURLY_SQL,
        "nombre_avions_uniques",
    ),
    "vw_avg_flight_metrics_hourly": (
        dashboard.AVG_METRICS_HOURLY_SQL,
        "altitude_moyenne_m",
    ),
    "vw_flight_trajectories_sequenced": (dashboard.TRAJECTORIES_SQL, "sequence_num"),
    "vw_aircraft_in_tls_zone_hourly": (
        dashboard.ZONE_HOURLY_SQL,
        "nombre_avions_uniques_zone_tls",
    ),
}


def test_unique_aircraft_matches_addresses_exactly_and_ignores_nulls(spark):
    flights_df = make_flights_df(
        spark, [*map(state, ["ab", "ab", "AB", "ab ", "", None]), state(None, at(2))]
    )
    assert count_occurrences(
        kpis.unique_aircraft_hourly(flights_df), "hour", "nombre_avions_uniques"
    ) == {(0, 4): 1, (2, 0): 1}


def test_origin_counts_include_whitespace_but_not_empty_or_null_countries(spark):
    flights_df = make_flights_df(
        spark,
        [state(origin_country=country) for country in (None, "", "  ", "Valdoria")],
    )
    assert count_occurrences(
        kpis.aircraft_by_origin_hourly(flights_df), "origin_country"
    ) == {"  ": 1, "Valdoria": 1}


def test_averages_use_only_airborne_rows_with_altitude_and_velocity(spark):
    included = [state(baro_altitude=100.0, velocity=10.0)] * 2 + [
        state(None, baro_altitude=400.0, velocity=40.0)
    ]
    excluded = [
        state(on_ground=None),
        state(on_ground=True),
        state(velocity=None),
        state(baro_altitude=None),
    ]
    averages_df = kpis.avg_metrics_hourly(make_flights_df(spark, included + excluded))
    assert count_occurrences(
        averages_df, "altitude_moyenne_m", "vitesse_moyenne_mps"
    ) == {(200.0, 20.0): 1}


def test_default_zone_has_inclusive_great_circle_boundaries(spark):
    inside = {(1.25, 43.55), (1.45, 43.7), (1.25, 43.6), (1.45, 43.6), (1.35, 43.70002)}
    outside = {
        (1.35, 43.55002),
        (1.35, 43.70005),
        (1.249999, 43.6),
        (361.35, 43.6),
        (-178.65, -43.6),
        (None, 43.6),
    }
    flights_df = make_flights_df(
        spark, [state(longitude=lon, latitude=lat) for lon, lat in inside | outside]
    )
    assert (
        set(
            count_occurrences(
                filters.filter_by_zone(flights_df), "longitude", "latitude"
            )
        )
        == inside
    )


def test_panel_uses_inclusive_date_range_and_deduplicates_across_countries(spark):
    rows = [
        state("a", at(0, 0, -1)),
        state("a"),
        state("a", origin_country="Kestrany"),
        state("b", at(47, 59)),
    ]
    rows += [state("c", at(48)), state("d", origin_country="valdoria")]
    panel_df = kpis.filtered_panel(
        make_flights_df(spark, rows),
        date(2025, 4, 11),
        date(2025, 4, 12),
        ["Valdoria", "Kestrany"],
    )
    assert count_occurrences(panel_df, "heure", "nombre_avions_uniques") == {
        (at(0), 1): 1,
        (at(47), 1): 1,
    }


def test_trajectory_spans_days_and_keeps_duplicate_reports(spark):
    rows = [
        state("a", at(30), baro_altitude=3.0),
        state("a", at(1), fetch_time=at(1, 10), baro_altitude=None),
        state("a", at(1), baro_altitude=1.0),
        state("a", at(2), time_position=None),
        *[state(None)] * 2,
    ]
    trajectories_df = tracks.trajectories(make_flights_df(spark, rows))
    assert count_occurrences(
        trajectories_df,
        "icao24",
        "sequence_num",
        "prev_time_position",
        "prev_baro_altitude",
    ) == Counter(
        [
            ("a", 1, None, None),
            ("a", 2, at(1), 1.0),
            ("a", 3, at(1), None),
            (None, 1, None, None),
            (None, 2, at(), 9e3),
        ]
    )


def test_latest_position_takes_all_fields_from_one_row(spark):
    rows = [
        state("a", at(1)),
        state("a", at(2), velocity=None),
        state("a", at(3), latitude=95.0),
    ]
    assert count_occurrences(
        tracks.latest_positions(make_flights_df(spark, rows)),
        "time_position",
        "velocity",
    ) == {(at(2), None): 1}


def test_rolling_count_drops_aircraft_after_24_hours(spark):
    flights_df = make_flights_df(
        spark, [state("a"), state("b", at(1)), state("a", at(25)), state(None, at(26))]
    )
    counts = {
        hour: tuple(metrics)
        for hour, *metrics in count_occurrences(
            series.rolling_unique_aircraft(flights_df)
        )
    }
    assert sorted(counts) == [at(hour) for hour in range(27)]
    assert [counts[at(hour)] for hour in (1, 23, 24, 25)] == [
        (1, 2, 1, 2),
        (0, 2, 0, 2),
        (0, 1, 0, 2),
        (1, 1, 0, 2),
    ]


@pytest.mark.parametrize("view", VIEWS)
def test_view_matches_reference_query(spark, data_dir, view):
    views.publish_views(spark, register_table(spark, data_dir, "flight_states"))
    assert_same_rows(
        spark.sql(f"SELECT * FROM {view}"), run_sql(VIEWS[view][0], data_dir)
    )


def test_view_listing_includes_descriptions_and_control_totals(spark, data_dir):
    listing = {
        row["view_name"]: row
        for row in collect_records(dashboard.views_sql(spark, data_dir))
    }
    assert listing.keys() == VIEWS.keys()
    for view, (query, column) in VIEWS.items():
        values = run_sql(query, data_dir)[column].to_pylist()
        assert listing[view]["description"]
        assert (listing[view]["row_count"], listing[view]["total"]) == (
            len(values),
            pytest.approx(sum(values)),
        )


def test_trajectory_view_numbers_duplicates_without_sorting_them(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(views, "_COPIES_PER_BLOCK", 7)
    distinct_rows = [
        state(address, at(5 * i)) for address in ("a", None) for i in range(30)
    ]
    flights_df = with_partition_columns(
        make_flights_df(
            spark, [*distinct_rows, *[state("a", at(24))] * 30, distinct_rows[-1]]
        )
    )
    flights_df.createOrReplaceTempView("repetitive")
    view_df = spark.sql(
        next(
            view.query
            for view in views.kpi_views("repetitive")
            if "trajectories" in view.name
        )
    )
    assert count_occurrences(view_df) == count_occurrences(
        tracks.trajectories(flights_df)
    )
    view_df.explain()
    assert "partial_count(1)" in capsys.readouterr().out.rpartition("Exchange")[2]
