"""Validate, explode and decode JSON snapshots into typed flight rows.

A snapshot is ``{"time": epoch seconds, "states": [vector, ...]}``, where each state vector is an array of
positional fields of mixed types.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import hour_start, partition_keys
from skytally.functions.conversions import cast_string, epoch_timestamp
from skytally.schema import PARTITION_COLUMNS, VECTOR_FIELDS

_TIME_FIELD = "time: bigint"
_STATES_FIELD = "states: array<array<string>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def _parse_object(text: Column, *fields: str) -> Column:
    """Parse ``fields`` from JSON; return null unless ``text`` is exactly one object and the fields match their types.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped as the first value
    of a map with two hash-derived sentinel keys, which must be unchanged after parsing.
    """
    first_key = F.xxhash64(text).cast("string")
    last_key = F.concat(first_key, F.lit("!"))
    wrapped = F.concat(
        F.lit('{"entries":{"'),
        first_key,
        F.lit('":'),
        text,
        F.lit(',"'),
        last_key,
        F.lit('":null}}'),
    )
    schema = f"entries map<string, struct<{', '.join(fields)}>>, malformed string"

    def unwrap_value(parsed: Column) -> Column:
        is_valid = parsed["malformed"].isNull() & (
            F.map_keys(parsed["entries"]) == F.array(first_key, last_key)
        )
        return F.when(is_valid, F.get(F.map_values(parsed["entries"]), 0))

    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_value
    )[0]


def parse_snapshots(documents: DataFrame, text_column: str) -> DataFrame:
    """Add ``time`` and ``states`` for valid documents, and a rejection ``reason`` for invalid ones.

    The reason is the first failed check: ``not_object`` (empty, markup, truncated or a non-object JSON value),
    ``no_time`` (no JSON integer) or ``bad_states`` (neither null nor an array of arrays and nulls). A snapshot
    is still valid if it has no aircraft, malformed vectors or a time outside the timestamp range.
    Values are read as strings; numbers with a fraction or exponent take their shortest form, so 1.50 becomes "1.5".
    """
    text = F.col(text_column).cast("string")

    def parse_time(sql_type: str) -> Column:
        return F.from_json(text, f"time {sql_type}")["time"]

    # The explode blocks predicate pushdown, which would make each downstream filter parse the JSON again.
    parsed = documents.withColumn(
        "snapshot", F.explode(F.array(_parse_object(text, _TIME_FIELD, _STATES_FIELD)))
    )
    is_parsed = F.col("snapshot.time").isNotNull()
    has_int_time = parse_time("double").isNotNull() & parse_time("string").rlike(
        r"^-?\d+$"
    )
    reason = (
        F.when(is_parsed, None)
        .when(_parse_object(text).isNull(), "not_object")
        .when(
            has_int_time,
            F.when(_parse_object(text, _STATES_FIELD).isNull(), "bad_states"),
        )
        .otherwise("no_time")
    )
    states = F.when(is_parsed, F.col("snapshot.states")).when(
        has_int_time, _parse_object(text, _STATES_FIELD)["states"]
    )
    return parsed.select(
        *documents.columns,
        "snapshot.time",
        states.alias("states"),
        reason.alias("reason"),
    )


def snapshot_time() -> Column:
    """Return a parsed snapshot's timestamp; null if the document is invalid or the time is out of range."""
    return epoch_timestamp(F.col("time"))


def snapshot_hour() -> Column:
    """Return the hour of the flight table partition that a parsed snapshot belongs to."""
    return hour_start(snapshot_time())


def is_valid_snapshot() -> Column:
    """Return true for parsed documents that passed validation."""
    return F.col("reason").isNull()


def vector_count() -> Column:
    """Count the state vectors in a parsed document, including nulls; 0 for an invalid document."""
    return F.coalesce(F.array_size("states"), F.lit(0))


def describe_snapshots(
    parsed: DataFrame, text_column: str, keep_columns: Sequence[Column | str]
) -> DataFrame:
    """Return each valid snapshot's time, vector count and whether ``states`` is populated, null/empty or missing."""
    has_states_field = F.array_contains(
        F.json_object_keys(F.col(text_column).cast("string")), "states"
    )
    content = (
        F.when(vector_count() > 0, "aircraft")
        .when(has_states_field, "no_aircraft")
        .otherwise("no_field")
    )
    return parsed.filter(is_valid_snapshot()).select(
        *keep_columns,
        snapshot_time().alias("fetch_time"),
        vector_count().alias("state_count"),
        content.alias("content"),
    )


def explode_states(snapshots: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Return ``keep_columns``, vector_index, fetch_time and vector per vector, skipping snapshots without a time."""
    timestamped = snapshots.select(
        *keep_columns, snapshot_time().alias("fetch_time"), "states"
    )
    vectors = timestamped.filter(F.col("fetch_time").isNotNull()).select(
        "*", F.posexplode("states").alias("vector_index", "vector")
    )
    return vectors.select(*keep_columns, "vector_index", "fetch_time", "vector")


def vector_columns() -> list[Column]:
    """Cast the fields of ``vector`` to typed columns. Missing, null and uncastable values become null."""
    return [
        cast_string(F.get("vector", f.position), f.type).alias(f.name)
        for f in VECTOR_FIELDS
    ]


def decode_states(snapshots: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Decode each vector into a flight row that starts with ``keep_columns`` and vector_index. Duplicates are kept."""
    vectors = explode_states(snapshots, keep_columns)
    return with_partition_columns(
        vectors.select(*keep_columns, "vector_index", "fetch_time", *vector_columns())
    )


def with_partition_columns(flights: DataFrame) -> DataFrame:
    """Add the flight table's partition columns, unless they are already present."""
    if set(PARTITION_COLUMNS) <= set(flights.columns):
        return flights
    return flights.select("*", *partition_keys("fetch_time"))
