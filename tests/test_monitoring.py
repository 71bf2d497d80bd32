"""Edge-case tests for the feed and message queue monitoring reports."""

from collections import Counter

from skytally.operators import monitoring
from skytally.operators.snapshots import parse_snapshots
from tests.builders import (
    at,
    count_occurrences,
    make_flights_df,
    make_df,
    make_snapshot_json,
    state,
)


def make_polls_df(spark, *responses):
    return parse_snapshots(
        make_df(
            spark,
            "landing_files",
            [(i, *response) for i, response in enumerate(responses)],
        ),
        "body",
    )


def test_poll_gaps_start_at_fifteen_minutes_and_ignore_invalid_responses(spark):
    times = [at(0), at(0, 14, 59.9), at(0, 29, 59), at(48, 29, 59)]
    polls_df = make_polls_df(
        spark,
        *((1, time, make_snapshot_json(time)) for time in times * 2),
        (1, at(24), "")
    )
    assert count_occurrences(monitoring.poll_gaps(polls_df)) == Counter(
        [(1, at(0, 14, 59), times[2], 1), (1, *times[2:], 287)]
    )


def test_feed_health_includes_inactive_and_unregistered_feeds(spark):
    northern_snapshot = make_snapshot_json(at(0), "a", "b", latitude=50.0)
    null_longitude_snapshot = make_snapshot_json(
        at(0), "c", latitude=50.0, longitude=None
    )
    registered_polls = [
        (1, at(0), northern_snapshot),
        (1, at(1), make_snapshot_json(at(1))),
        (1, at(2), ""),
    ]
    polls_df = make_polls_df(
        spark,
        *registered_polls,
        (3, at(0), northern_snapshot),
        (3, at(0), null_longitude_snapshot)
    )
    feeds_df = make_df(
        spark, "ingest_feeds", [{"feed_id": 1, "lat_max": 50.0}, {"feed_id": 2}]
    )
    assert count_occurrences(monitoring.feed_health(polls_df, feeds_df)) == Counter(
        [(1, 3, 1, 1, 2, 0, at(1)), (2, 0, 0, 0, 0, 0, None), (3, 2, 0, 0, 3, 2, at(0))]
    )


def test_feed_overlap_matches_observations_seconds_apart(spark):
    polls_df = make_polls_df(
        spark,
        (1, at(1), make_snapshot_json(at(0, 59, 58), "a", "a", "b", None)),
        (2, at(1), make_snapshot_json(at(1), "a")),
    )
    assert count_occurrences(monitoring.feed_overlap(polls_df)) == Counter(
        [(1, 2, 1, 1.5), (2, 1, 0, 2.0)]
    )


def test_reconciliation_flags_backfill_only_for_observations_missing_from_table(spark):
    polls_df = make_polls_df(
        spark, (1, at(9), make_snapshot_json(at(0), "a", "a", "b", None))
    )
    stored_df = make_flights_df(spark, [state("a"), state("a"), state("a", at(1))])
    report_df = monitoring.reconcile_landing(polls_df, stored_df)
    assert count_occurrences(report_df) == Counter(
        [(at(0), 1, 1, 0, True), (at(1), 0, 0, 1, False)]
    )


def test_message_delays_deduplicates_redelivered_messages(spark):
    delayed_message = (1, at(2), make_snapshot_json(at(0)))
    messages_df = make_df(
        spark,
        "state_messages",
        [
            delayed_message,
            delayed_message,
            (2, at(2), make_snapshot_json(at(3))),
            (3, at(2), ""),
        ],
    )
    assert count_occurrences(monitoring.message_delays(messages_df)) == {
        (at(2), 3, 1, 1, 1, 1, 1, 1, 7200): 1
    }
