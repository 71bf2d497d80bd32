"""Check that the strategies for skewed keys and large lookups match a plain window or join."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skytally.operators.sequences import fill_forward, number_rows
from skytally.operators.skew import Lookup, find_skewed_keys
from skytally.session import SKEWED_KEY_ROWS, overridden
from tests.builders import count_occurrences, make_df

SCHEMA = "key string, place int, value int"


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 150 + [None] * 80 + [f"key{n}" for n in range(30)] * 3
    sort_keys = rng.sample(range(1000), len(keys))
    values = [rng.randrange(100) if rng.random() < 0.05 else None for _ in keys]
    return make_df(spark, SCHEMA, zip(keys, sort_keys, values)).repartition(3)


def test_detects_skewed_keys_including_null(spark, rows):
    assert find_skewed_keys(rows, ["key"]) is None
    with overridden(spark, {SKEWED_KEY_ROWS.key: 20}):
        assert set(
            count_occurrences(rows.filter(find_skewed_keys(rows, ["key"])), "key")
        ) == {"hot", None}


def test_number_rows_matches_plain_window(spark, rows, either_method):
    rows = rows.union(
        make_df(spark, SCHEMA, [("hot", 500, 7)] * 100 + [("hot", None, 1)])
    )
    window = Window.partitionBy("key").orderBy("place", "value")
    expected_df = rows.select(
        "*",
        F.row_number().over(window).alias("n"),
        F.lag("value").over(window).alias("before"),
    )
    assert count_occurrences(
        number_rows(rows, ["key"], ["place", "value"], ["value"])
    ) == count_occurrences(expected_df)


def test_fill_forward_matches_plain_window(rows, either_method):
    expected_df = rows.withColumn(
        "value", F.last("value", True).over(Window.partitionBy("key").orderBy("place"))
    )
    assert count_occurrences(
        fill_forward(rows, ["key"], ["place"], "value")
    ) == count_occurrences(expected_df)


def test_lookup_matches_plain_join(spark, rows, either_method):
    names_df = make_df(
        spark,
        "key string, name string",
        [("hot", "a"), ("hot", "b"), ("key1", None), (None, "never")],
    )
    lookup = Lookup(names_df, "key")
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert count_occurrences(lookup.join_to(rows, how)) == count_occurrences(
            rows.join(names_df, "key", how)
        )


def test_empty_lookup_matches_no_rows(spark, rows):
    assert (
        count_occurrences(Lookup(make_df(spark, "key string", []), "key").join_to(rows))
        == Counter()
    )
