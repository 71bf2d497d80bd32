"""Tests for snapshot validation and state vector decoding."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from skytally.functions.conversions import cast_string
from skytally.operators.monitoring import vector_field_profile
from skytally.operators.snapshots import (
    decode_states,
    describe_snapshots,
    parse_snapshots,
)
from skytally.schema import FLIGHT_COLUMNS
from tests.builders import (
    at,
    count_occurrences,
    make_df,
    collect_records,
    make_snapshot_json,
    state,
    to_state_vector,
)

# Synthetic API responses, most deliberately malformed, mapped to the expected rejection reason (None if valid).
DOCUMENTS = {
    '{"time": 1, "states": []}': None,
    '{"time": 1, "states": null}': None,
    '{"time": 1}': None,
    '\n{"extra": {"time": "x"},\n "states": [null, [], [1, [2], {"a": 3}]], "time": -5}\n': None,
    '{"time": 1, "end#": "x", "malformed": 2, "entries": 3}': None,
    '{"time": 1744351203000, "states": [[]]}': None,
    '{"time": 123456789012345678901234567890, "states": [[]]}': None,
    '{"time": 123456789012345678901234567890, "states": 1}': "bad_states",
    '{"time": 1}},"entries":{"x":{"time": 2}': "not_object",
    '{"time": 1},"x":null': "not_object",
    '{"time": 1e3}': "no_time",
    "": "not_object",
    "  ": "not_object",
    "null": "not_object",
    "17": "not_object",
    "<html>502 Bad Gateway</html>": "not_object",
    '[{"time": 1, "states": []}]': "not_object",
    '{"time": 1, "states": [["a"': "not_object",
    '{"time": 1} trailing': "not_object",
    '{"time": 1}{"time": 2}': "not_object",
    '{"time": 1},{"time": 2}': "not_object",
    '{"time": 1}]}': "not_object",
    "{'time': 1}": "not_object",
    '{"time": 1, "states": [[NaN]]}': "not_object",
    "{}": "no_time",
    '{"time": null, "states": []}': "no_time",
    '{"time": "1", "states": []}': "no_time",
    '{"time": 1.5, "states": 3}': "no_time",
    '{"time": true}': "no_time",
    '{"Time": 1}': "no_time",
    '{"time": 1, "states": "none"}': "bad_states",
    '{"time": 1, "states": ""}': "bad_states",
    '{"time": 1, "states": {}}': "bad_states",
    '{"time": 1, "states": [[], 3]}': "bad_states",
    '{"states": [{"a": 1}], "time": 1}': "bad_states",
    '{"states": {"a": [1]}, "time": 1}': "bad_states",
}


def parse_bodies(spark, *bodies):
    return parse_snapshots(
        make_df(spark, "body string", [(body,) for body in bodies]), "body"
    )


def decode_vectors(spark, *vectors):
    return collect_records(
        decode_states(parse_bodies(spark, json.dumps({"time": 0, "states": vectors})))
    )


def test_reports_first_matching_rejection_reason(spark):
    assert {
        row["body"]: row["reason"]
        for row in collect_records(parse_bodies(spark, *DOCUMENTS))
    } == DOCUMENTS


def test_empty_snapshots_are_classified_and_yield_no_rows(spark):
    snapshots_df = parse_bodies(
        spark, '{"time": 1}', '{"time": 1, "states": null}', '{"time": 1, "states": []}'
    )
    assert count_occurrences(
        describe_snapshots(snapshots_df, "body", []), "content"
    ) == {"no_field": 1, "no_aircraft": 2}
    assert decode_states(snapshots_df).isEmpty()


def test_out_of_range_timestamp_passes_validation_but_yields_no_rows(spark):
    snapshots_df = parse_bodies(
        spark,
        *(
            f'{{"time": {time}, "states": [[]]}}'
            for time in (1744351203000, -(2**63), 10**30)
        ),
    )
    assert count_occurrences(describe_snapshots(snapshots_df, "body", [])) == {
        (None, 1, "aircraft"): 3
    }
    assert decode_states(snapshots_df).isEmpty()


def test_numbers_in_string_fields_are_normalized(spark):
    states_df = decode_states(
        parse_bodies(spark, '{"time": 0, "states": [[400012, 1.50, 400e12]]}')
    )
    assert count_occurrences(states_df, "icao24", "callsign", "origin_country") == {
        ("400012", "1.5", "4.0E14"): 1
    }


def test_state_vector_round_trip(spark):
    time = at(22, 13, 20)
    states_df = decode_states(
        parse_bodies(
            spark, make_snapshot_json(time, "aaa001", origin_country="Côte d'Orvane")
        )
    )
    partition = {"year": 2025, "month": 4, "day": 11, "hour": 22}
    assert collect_records(states_df.select(*FLIGHT_COLUMNS)) == [
        state(time=time, origin_country="Côte d'Orvane") | partition
    ]


def test_irregular_vectors_each_decode_to_one_row(spark):
    vector = to_state_vector(state())
    with_sensors = [*vector[:12], [1, 2], *vector[13:]]
    base_row, short_row, long_row, sensors_row, null_row, numeric_row = decode_vectors(
        spark, vector, vector[:12], [*vector, 9], with_sensors, None, [7]
    )
    assert short_row == base_row | dict.fromkeys(
        ["geo_altitude", "squawk", "spi", "position_source"]
    ) | {"vector_index": 1}
    assert long_row == base_row | {"vector_index": 2}
    assert sensors_row == base_row | {"vector_index": 3}
    assert (null_row["fetch_time"], null_row["icao24"]) == (
        base_row["fetch_time"],
        None,
    )
    assert numeric_row["icao24"] == "7"


def from_epoch_seconds(seconds):
    return datetime.fromtimestamp(seconds, timezone.utc)


@pytest.mark.parametrize(
    "sql_type, expected",
    [
        (
            "double",
            {" 1.5 ": 1.5, "-2e3": -2000.0}
            | dict.fromkeys(["", "n/a", "12,5", "NaN", "12f", "1e999", None]),
        ),
        (
            "int",
            {
                "2.0": 2,
                " 3 ": 3,
                "-1.7": -1,
                "2147483647": 2**31 - 1,
                "2147483648": None,
                "x": None,
            },
        ),
        (
            "boolean",
            {
                " TRUE ": True,
                "y": True,
                "1": True,
                "f": False,
                "No": False,
                "0": False,
                "2": None,
                "": None,
            },
        ),
        (
            "timestamp",
            {
                "1700000000.9": from_epoch_seconds(1700000000),
                "9" * 18: None,
                "9" * 30: None,
                "soon": None,
            },
        ),
        (
            "timestamp",
            {
                "1744351203.99999999 ": from_epoch_seconds(1744351203),
                "1.9e3": from_epoch_seconds(1900),
                "1.9x": None,
            },
        ),
        ("int", {"2." + "9" * 30: 2, "-." + "9" * 30: 0, "1.9.9": None}),
        (
            "timestamp",
            dict.fromkeys(
                ["1.74435120399999999e9", "17443512039999999999E-10"],
                from_epoch_seconds(1744351203),
            ),
        ),
        (
            "int",
            {
                "0.0000" + "9" * 30 + "e5": 9,
                "29999999999999.9999999e-13": 2,
                "3" + "0" * 30 + "e-30": 3,
            },
        ),
        # These two instants have the same wall-clock time in central Europe (end of DST).
        (
            "timestamp",
            {
                "1729989000": from_epoch_seconds(1729989000),
                "1729992600": from_epoch_seconds(1729992600),
            },
        ),
    ],
)
def test_cast_string_returns_null_for_invalid_input(spark, sql_type, expected):
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(
            count_occurrences(
                df.withColumn("value", cast_string(F.col("text"), sql_type))
            ).keys()
        )
        == expected
    )


def test_field_profile_accounts_for_every_vector(spark):
    vectors = [None, [], ["a", None, "c", "late"], ["x"] * 18]
    profile = collect_records(
        vector_field_profile(
            make_df(spark, "raw_snapshots", [(1, None, vectors), (2, 5, None)])
        )
    )
    counts = {index: tuple(rest) for index, *rest in (row.values() for row in profile)}
    assert sorted(counts) == list(range(18))
    assert (counts[0], counts[1], counts[3], counts[17]) == (
        (2, 0, 0, 2),
        (2, 1, 0, 1),
        (2, 0, 2, 0),
        (3, 0, 0, 1),
    )
