"""Tests for corrections and maintenance of stored tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytally.operators.snapshots import with_partition_columns
from skytally.plans import reports
from skytally.schema import STATE_COLUMNS
from tests.builders import (
    at,
    count_occurrences,
    make_flights_df,
    collect_records,
    state,
)

STORED_STATES = [
    state("a", at(1)),
    state("a", at(1)),
    state("b", at(1)),
    state(None, at(1)),
    state("a", at(2)),
]


INVALID_STATES = [
    state("fine", latitude=None),
    state("  ", latitude=91.0, longitude=None, last_contact=at(1)),
    state("twice", callsign=None),
    state("twice", callsign="LATER"),
    state(None, time_position=None),
    state(None, time_position=None),
]


def test_quality_report_counts_row_under_every_violated_rule(spark, tmp_path):
    report_df = reports.store_quality_report(
        make_flights_df(spark, [*INVALID_STATES, state(time=at(1))]), tmp_path
    ).read()
    assert count_occurrences(report_df) == Counter(
        [(at(0), 6, 3, 1, 1, 2, False), (at(1), 1, 0, 0, 0, 0, True)]
    )


def test_quality_split_preserves_all_rows_and_records_quarantine_reasons(
    spark, tmp_path, either_method
):
    flights_df = make_flights_df(spark, [*INVALID_STATES, *[state("flood")] * 50])
    split = reports.QualitySplit(spark, tmp_path)
    split.store(flights_df)
    assert count_occurrences(split.quarantined(), "icao24", "reasons") == {
        ("  ", "missing_key,bad_position,future_contact"): 1,
        ("twice", "repeated_vector"): 1,
        (None, "missing_key"): 1,
        (None, "missing_key,repeated_vector"): 1,
        ("flood", "repeated_vector"): 49,
    }
    assert (
        collect_records(split.accepted().filter(F.col("icao24") == "twice"))[0][
            "callsign"
        ]
        is None
    )
    assert count_occurrences(split.accepted(), *STATE_COLUMNS) + count_occurrences(
        split.quarantined(), *STATE_COLUMNS
    ) == count_occurrences(flights_df)


def test_revalidating_hour_overwrites_accepted_and_quarantined_rows(spark, tmp_path):
    split = reports.QualitySplit(spark, tmp_path)
    split.store(
        make_flights_df(
            spark,
            [
                state("a"),
                state("b", latitude=91.0),
                state("c", at(1)),
                state(None, at(2)),
            ],
        )
    )
    split.store(
        make_flights_df(
            spark, [state("a"), state("b"), state("c", at(1), latitude=91.0)]
        )
    )
    assert count_occurrences(split.accepted(), "icao24") == {"a": 1, "b": 1}
    assert count_occurrences(split.quarantined(), "icao24") == {"c": 1, None: 1}
