"""Check that partitioning by day does not affect lag, lead or sessionization results."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from skytally.operators import timelines
from tests.brute_force import runs
from tests.builders import at, count_occurrences, make_df

GAP_S = 1800


def generate_timeline(seed, intervals_s):
    rng = random.Random(seed)
    offsets_s = [86400 - GAP_S]
    for _ in range(200):
        offsets_s.append(offsets_s[-1] + rng.choice(intervals_s))
    return [at(seconds=offset_s) for offset_s in offsets_s]


TIMES = {
    "for_days_on_end": generate_timeline(1, [GAP_S]),
    "on_and_off": generate_timeline(2, [1, 600, GAP_S, GAP_S, GAP_S + 1, 20_000]),
    "seldom": generate_timeline(3, [600, 200_000]),
    "once": [at(0)],
}
PAIRS = [
    (key, time, prev_time)
    for key, times in TIMES.items()
    for prev_time, time in pairwise([None, *times])
]
SESSIONS = [
    (key, session) for key, times in TIMES.items() for session in runs(times, GAP_S)
]


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(
        spark, "key string, time timestamp", [(key, time) for key, time, _ in PAIRS]
    ).repartition(3)


def within_gap(earlier, later):
    return earlier and later and (later - earlier).total_seconds() <= GAP_S


def test_finds_previous_row_regardless_of_gap(rows):
    assert count_occurrences(timelines.with_previous(rows, ["key"], "time")) == Counter(
        PAIRS
    )


def test_finds_previous_row_within_gap_across_midnight(rows):
    result_df = timelines.with_previous_within_gap(rows, ["key"], "time", [], GAP_S)
    expected = [
        (key, time, prev_time if within_gap(prev_time, time) else None)
        for key, time, prev_time in PAIRS
    ]
    assert count_occurrences(result_df, "key", "time", "prev_time") == Counter(expected)


def test_finds_next_time_across_midnight(rows):
    expected = [
        (key, time, next_time if within_gap(time, next_time) else None)
        for key, times in TIMES.items()
        for time, next_time in pairwise([*times, None])
    ]
    assert count_occurrences(
        timelines.with_next_time(rows, ["key"], "time", F.lit(True), GAP_S)
    ) == Counter(expected)


def test_sessions_span_multiple_days(rows):
    args = (
        rows,
        ["key"],
        "time",
        timelines.session_gap_cutoff("time", GAP_S),
        {"size": (F.sum, F.lit(1))},
    )
    assert count_occurrences(timelines.sessionize(*args)) == Counter(
        (key, session[0], session[-1], len(session)) for key, session in SESSIONS
    )
    assert count_occurrences(timelines.with_sessions(*args)) == Counter(
        (key, time, session[0], session[-1], len(session))
        for key, session in SESSIONS
        for time in session
    )
