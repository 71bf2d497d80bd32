"""Tests for the aircraft register, its change feed and enrichment from both. All records are synthetic."""

from collections import Counter

import pytest

from skytally.operators import register
from skytally.plans.register_store import RegisterStore
from tests.builders import at, count_occurrences, make_flights_df, make_df, state

RECORDS = [
    (1, " AAA ", "UNDATED", "T1", "AIR", None),
    (2, "aaa", "LOWER-ID", "T1", "AIR", at(1)),
    (3, "aaa", "CURRENT", "T1", "XXX", at(1)),
    (4, "bbb", "SOLD", None, "AIR", at(1)),
    (5, "  ", "BLANK", "T1", None, at(1)),
    (6, None, "NULL", "T1", None, at(1)),
]
CHANGES = [
    (1, at(1), "upsert", "AAA", "BEATS-RECORD"),
    (2, at(3), "delete", "bbb"),
    (3, at(2), "upsert", "bbb", "BEFORE-DELETE"),
    (4, at(2), "rename", "aaa", "NOT-UNDERSTOOD"),
    (5, at(2), "upsert", "ccc", "NEW"),
]


def test_enrichment_left_joins_current_record(spark, either_method):
    enriched_df = register.enrich_aircraft(
        make_flights_df(spark, map(state, ["Aaa "] * 30 + ["bbb", "zzz", "", None])),
        make_df(spark, "aircraft_register", RECORDS),
        make_df(
            spark, "aircraft_types", [{"type_code": "T1", "category": "turboprop"}]
        ),
        make_df(spark, "airlines", [("AIR", "Air Example")]),
    )
    assert count_occurrences(
        enriched_df,
        "icao24",
        "registration",
        "category",
        "airline_code",
        "airline_name",
    ) == {
        ("Aaa ", "CURRENT", "turboprop", "XXX", None): 30,
        ("bbb", "SOLD", None, "AIR", "Air Example"): 1,
        **{(address, None, None, None, None): 1 for address in ("zzz", "", None)},
    }


@pytest.mark.parametrize("max_versions_to_scan", [64, 2])
def test_as_of_join_uses_version_valid_at_fetch_time(
    spark, either_method, max_versions_to_scan
):
    expected = {
        ("aaa", at(0), "UNDATED", None): 30,
        ("aaa", at(1), "BEATS-RECORD", at(1)): 30,
        ("bbb", at(0), None, None): 1,
        ("bbb", at(2, 59), "BEFORE-DELETE", at(2)): 1,
        ("bbb", at(3), None, None): 1,
        (None, at(3), None, None): 30,
    }
    enriched_df = register.enrich_aircraft_as_of(
        make_flights_df(
            spark,
            [
                state(address, time)
                for address, time, _, _ in Counter(expected).elements()
            ],
        ),
        make_df(spark, "aircraft_register", RECORDS),
        make_df(spark, "register_changes", CHANGES * 2),
        max_versions_to_scan,
    )
    assert (
        count_occurrences(
            enriched_df, "icao24", "fetch_time", "registration", "valid_from"
        )
        == expected
    )


def test_stale_upsert_does_not_restore_deleted_aircraft(spark, tmp_path):
    store = RegisterStore(spark, tmp_path)
    store.apply_changes(make_df(spark, "register_changes", CHANGES[:2]))
    store.load_dump(make_df(spark, "aircraft_register", RECORDS))
    for _ in range(2):
        store.apply_changes(make_df(spark, "register_changes", CHANGES[2:] * 2))
    assert count_occurrences(store.read(), "icao24", "registration") == {
        ("aaa", "BEATS-RECORD"): 1,
        ("ccc", "NEW"): 1,
    }


def test_finds_unregistered_aircraft_despite_null_register_keys(spark):
    flights_df = make_flights_df(
        spark,
        [state("AAA"), state("zzz"), state(" ZZZ", at(24)), state(" "), state(None)],
    )
    unregistered_df = register.unregistered_aircraft(
        flights_df, make_df(spark, "aircraft_register", RECORDS)
    )
    assert count_occurrences(unregistered_df) == {("zzz", 2, 2, at(0), at(24)): 1}


def test_reopened_store_preserves_bucket_count(spark, tmp_path):
    RegisterStore(spark, tmp_path, buckets=1).load_dump(
        make_df(spark, "aircraft_register", RECORDS)
    )
    RegisterStore(spark, tmp_path, buckets=99).apply_changes(
        make_df(spark, "register_changes", CHANGES)
    )
    assert [bucket_dir.name for bucket_dir in tmp_path.glob("bucket=*")] == ["bucket=0"]
