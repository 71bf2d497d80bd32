"""Tests for streaming jobs with late and duplicate messages and a failure between batch write and commit."""

import os
from collections import Counter

import pytest
from skytally.sources.dataset import TABLE_SCHEMAS
from skytally.streaming import aircraft, counts, loaders
from skytally.streaming.closed_hours import ClosedHours
from tests.builders import (
    at,
    count_occurrences,
    box_wkt,
    make_df,
    write_landing_file,
    make_snapshot_json,
    state,
)
from tests.failures import stopped_at

# Synthetic message with a truncated payload.
MALFORMED_MESSAGE = (99, at(0), '{"time": 17')


def make_message(message_id, time, *addresses, published_at=None, **overrides):
    return (
        message_id,
        published_at or time,
        make_snapshot_json(time, *addresses, **overrides),
    )


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "table"), str(tmp_path / "state")


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on two batches. The second is written, fails before commit and is replayed."""

    def run_with_replay(job, first_batch, second_batch, table_name="state_messages"):
        input_dir = str(tmp_path / "inbox")
        make_df(spark, table_name, first_batch).coalesce(1).write.parquet(input_dir)
        stream_df = spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
            input_dir
        )
        job.catch_up(stream_df)
        make_df(spark, table_name, second_batch).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        with stopped_at(job, "apply_batch", after=True):
            job.catch_up(stream_df)
        job.catch_up(stream_df)
        return job.read()

    return run_with_replay


def test_file_is_loaded_once_regardless_of_modification_time(spark, folders, tmp_path):
    job = loaders.LandingLoader(spark, *folders, str(tmp_path / "landing"))
    write_landing_file(tmp_path / "landing", at(1), make_snapshot_json(at(1), "new"))
    job.catch_up(job.files())
    os.utime(
        write_landing_file(
            tmp_path / "landing", at(0), make_snapshot_json(at(0), "restored")
        ),
        (1000, 1000),
    )
    for _ in range(2):
        job.catch_up(job.files())
    assert count_occurrences(job.read(), "icao24") == {"new": 1, "restored": 1}


def test_no_spark_job_collects_file_statuses_to_driver(
    spark, folders, tmp_path, monkeypatch
):
    job = loaders.LandingLoader(spark, *folders, str(tmp_path / "in"))
    sc = spark.sparkContext
    prior_job_ids = []
    for second in range(100):
        write_landing_file(
            tmp_path / "in", at(0, 0, second), make_snapshot_json(at(0), "a")
        )

    def apply_batch_spy(batch_df, batch_id):
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        prior_job_ids.append(
            sc.statusTracker().getJobIdsForGroup(
                sc.getLocalProperty("spark.jobGroup.id")
            )
        )
        loaders.LandingLoader.apply_batch(job, batch_df, batch_id)

    monkeypatch.setattr(job, "apply_batch", apply_batch_spy)
    job.catch_up(job.files())
    assert count_occurrences(job.read(), "icao24") == {"a": 100}
    assert prior_job_ids == [[]]


def test_messages_are_deduplicated_by_id_not_payload(spark, folders, run):
    job = loaders.MessageLoader(spark, *folders)
    original = make_message(1, at(0), "a", "b")
    result_df = run(
        job,
        [original, original, MALFORMED_MESSAGE],
        [original, MALFORMED_MESSAGE, make_message(2, at(0), "a", "b")],
    )
    assert count_occurrences(result_df, "message_id", "icao24") == Counter(
        [(1, "a"), (1, "b"), (2, "a"), (2, "b")]
    )
    assert count_occurrences(job.quarantine.read()) == {
        (*MALFORMED_MESSAGE, "not_object"): 1
    }


def test_hourly_window_closes_by_publish_time_not_arrival_time(
    spark, folders, run, tmp_path
):
    job = counts.UniqueHourly(spark, *folders, str(tmp_path / "late"))
    late = make_message(1, at(0, 30), "a", None, published_at=at(1, 15))
    on_time = make_message(2, at(0, 30), "b", "b", published_at=at(1, 14, 59))
    result_df = run(
        job, [late, make_message(3, at(9), None), MALFORMED_MESSAGE], [late, on_time]
    )
    assert count_occurrences(result_df) == {(at(0), 1, 2): 1, (at(9), 0, 0): 1}
    assert count_occurrences(job.late_messages.read()) == {(*late, "late"): 1}


def test_closed_hour_is_written_once_and_future_timestamp_closes_no_hours(
    spark, folders, tmp_path
):
    job = ClosedHours(spark, *folders)
    input_dir = str(tmp_path / "inbox")

    def process_messages(*messages):
        make_df(spark, "state_messages", messages).write.mode("append").parquet(
            input_dir
        )
        job.catch_up(
            spark.readStream.schema(TABLE_SCHEMAS["state_messages"]).parquet(input_dir)
        )
        return count_occurrences(job.read())

    future_dated = make_message(2, at(99), "wild", published_at=at(1))
    assert process_messages(
        make_message(1, at(0), "a"), MALFORMED_MESSAGE, future_dated
    ) == {(at(0), 1, False): 1}
    on_time = make_message(3, at(0, 5), "a", "b", None, published_at=at(1, 14))
    late = make_message(5, at(0), "d", published_at=at(1, 15))
    assert process_messages(on_time, late, make_message(4, at(1, 21), "c")) == {
        (at(0), 2, True): 1,
        (at(1), 1, False): 1,
    }
    assert set(count_occurrences(job.set_aside(), "message_id", "reason")) == {
        (2, "ahead_of_time"),
        (3, "no_address"),
        (5, "late"),
    }


def test_vector_is_counted_in_six_sliding_windows(spark, folders, run):
    parked = make_message(1, at(1), "a", on_ground=True)
    result_df = run(
        counts.SlidingUnique(spark, *folders),
        [parked],
        [parked, make_message(2, at(0, 59), "a", on_ground=False)],
    )
    assert count_occurrences(result_df) == Counter(
        (at(0, m), at(1, m), 1, int(m < 60)) for m in range(0, 70, 10)
    )


def test_late_rows_update_hourly_country_kpis(spark, folders, run):
    first_batch = [
        state("a", baro_altitude=100.0),
        state("a", at(30), on_ground=True),
        state(origin_country=""),
    ]
    second_batch = [state("a", baro_altitude=100.0), state(None, baro_altitude=400.0)]
    result_df = run(
        counts.CountryKpis(spark, *folders), first_batch, second_batch, "flight_states"
    )
    assert count_occurrences(result_df) == {
        (at(0), "Valdoria", 1, 200.0, 200.0): 1,
        (at(30), "Valdoria", 1, None, None): 1,
    }


def test_zone_counts_deduplicate_aircraft_across_batches(spark, folders, run):
    zones_df = make_df(
        spark,
        "airspace_zones",
        [{"zone_id": 1, "wkt": box_wkt(1, 43, 2, 44)}, {"zone_id": 2}],
    )
    second_batch = [
        make_message(2, at(0, 5), "a", "b"),
        make_message(3, at(0), "c", longitude=9.0),
    ]
    assert count_occurrences(
        run(
            counts.ZonesHourly(spark, *folders, zones_df),
            [make_message(1, at(0), "a")],
            second_batch,
        )
    ) == {(1, at(0), 2): 1}


def test_alert_is_raised_once_in_first_matching_batch(spark, folders, run):
    register_df = make_df(
        spark, "aircraft_register", [(1, "abc", "X-TEST", None, "AIR")]
    )
    job = counts.EmergencyAlerts(
        spark,
        *folders,
        register_df,
        make_df(spark, "airlines", [("AIR", "Air Example")])
    )
    second_batch = [
        make_message(2, at(0, 10), "abc", "new", " ", squawk="7700"),
        make_message(3, at(0), "calm"),
    ]
    assert count_occurrences(
        run(job, [make_message(1, at(0, 20), " ABC", squawk="7700")], second_batch)
    ) == {
        ("abc", "7700", at(0), at(0, 10), "X-TEST", "Air Example", 0): 1,
        ("new", "7700", at(0), at(0, 10), None, None, 1): 1,
    }


def test_late_message_does_not_overwrite_newer_position(spark, folders, run):
    first_batch = [make_message(1, at(2), "a", "b")]
    second_batch = [
        make_message(2, at(1), "a"),
        make_message(3, at(3), "b", velocity=None),
        make_message(4, at(4), "b", latitude=None),
    ]
    result_df = run(
        aircraft.LatestPositions(spark, *folders), first_batch, second_batch
    )
    assert count_occurrences(result_df, "icao24", "message_id", "velocity") == {
        ("a", 1, 200.0): 1,
        ("b", 3, None): 1,
    }


def test_late_row_renumbers_subsequent_trajectory_points(spark, folders, run):
    first_batch = [state("a", at(0)), state("a", at(50)), state(None)]
    second_batch = [state("a", at(25)), state(None)]
    result_df = run(
        aircraft.Trajectories(spark, *folders),
        first_batch,
        second_batch,
        "flight_states",
    )
    assert count_occurrences(
        result_df, "icao24", "sequence_num", "prev_time_position"
    ) == Counter(
        [
            ("a", 1, None),
            ("a", 2, at(0)),
            ("a", 3, at(25)),
            (None, 1, None),
            (None, 2, at(0)),
        ]
    )


def test_late_message_merges_sessions_across_midnight(spark, folders, run):
    first_batch = [
        make_message(1, at(23, 45), "a", "b"),
        make_message(2, at(24, 15), "a", "b", on_ground=True),
    ]
    second_batch = [
        first_batch[0],
        make_message(3, at(24), "a"),
        make_message(4, at(24, 0, 1), "b"),
    ]
    assert count_occurrences(
        run(aircraft.ContactSessions(spark, *folders), first_batch, second_batch)
    ) == {
        ("a", at(23, 45), at(24, 15), 3, False): 1,
        ("b", at(23, 45), at(23, 45), 1, True): 1,
        ("b", at(24, 0, 1), at(24, 15), 2, False): 1,
    }
