"""Ingestion monitoring: lag, outages, failing feeds, schema drift and hours missing from the table.

``polls`` are landed API responses (feed_id, landed_at) with the columns added by ``parse_snapshots``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import (
    HOUR_S,
    fetch_hour,
    hour_start,
    seconds_between,
    format_utc,
)
from skytally.functions.conversions import cast_string
from skytally.functions.fields import POLL_INTERVAL_S, Box, feed_bbox, nearest_poll_time
from skytally.operators.skew import Lookup
from skytally.operators.snapshots import (
    decode_states,
    is_valid_snapshot,
    parse_snapshots,
    snapshot_hour,
    snapshot_time,
    vector_columns,
    vector_count,
)
from skytally.operators.timelines import with_previous
from skytally.schema import VECTOR_FIELDS, VECTOR_LENGTH

DELAY_THRESHOLDS_S = {
    "over_1_minute": 60,
    "over_15_minutes": 900,
    "over_1_hour": HOUR_S,
}


def landing_hours(polls: DataFrame) -> DataFrame:
    """Map landing hours to the table hours they populate. The hourly load misses pairs more than an hour apart."""
    by_hour_pair = polls.filter(is_valid_snapshot()).groupBy(
        hour_start("landed_at").alias("landing_hour"),
        snapshot_hour().alias("fetch_hour"),
    )
    return by_hour_pair.agg(
        format_utc("landing_hour", "yyyy/MM/dd/HH").alias("folder"),
        F.count("*").alias("files"),
        F.sum(vector_count()).alias("vectors"),
        F.max(F.try_subtract(F.unix_seconds("landed_at"), "time")).alias("max_lag_s"),
        (F.abs(seconds_between("fetch_hour", "landing_hour")) > HOUR_S).alias(
            "out_of_reach"
        ),
    )


def poll_gaps(polls: DataFrame, interval_s: int = POLL_INTERVAL_S) -> DataFrame:
    """Find gaps of at least one missed poll between a feed's consecutive valid responses."""
    landed_second = F.timestamp_seconds(F.unix_seconds("landed_at"))
    arrivals = (
        polls.filter(is_valid_snapshot())
        .select("feed_id", landed_second.alias("gap_end"))
        .distinct()
    )
    missed_polls = (
        F.floor(seconds_between("prev_gap_end", "gap_end") / interval_s + 0.5) - 1
    )
    gaps = with_previous(arrivals, ["feed_id"], "gap_end").filter(missed_polls >= 1)
    return gaps.select(
        "feed_id",
        F.col("prev_gap_end").alias("gap_start"),
        "gap_end",
        missed_polls.alias("missed_polls"),
    )


def feed_health(polls: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count invalid responses, empty responses and vectors outside the bounding box for each feed in either input."""
    bbox_lookup = Lookup(feeds.select("feed_id", *Box._fields), "feed_id")
    responses = bbox_lookup.join_to(
        polls.select("feed_id", "landed_at", "reason", "states"), "left"
    )
    vectors = responses.select(
        "*", F.posexplode_outer("states").alias("vector_index", "vector")
    )
    index = F.col("vector_index")
    has_coordinates = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    count_conditions = {
        "files": index.isNull() | (index == 0),
        "bad_files": ~is_valid_snapshot(),
        "quiet_files": is_valid_snapshot() & index.isNull(),
        "vectors": index.isNotNull(),
        "outside_box": has_coordinates & ~feed_bbox().holds_position(),
    }
    health = (
        vectors.select("*", *vector_columns())
        .groupBy("feed_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.max(F.when(is_valid_snapshot(), F.col("landed_at"))).alias(
                "last_good_at"
            ),
        )
    )
    return health.join(feeds.select("feed_id"), "feed_id", "full").fillna(
        0, list(count_conditions)
    )


def feed_overlap(polls: DataFrame) -> DataFrame:
    """Count each feed's total and exclusive sightings. Exclusive ones would be lost if the feed were disabled.

    A sighting is an (address, poll) pair, so each window partition has at most one row per feed.
    """
    vectors = decode_states(polls, ["feed_id"]).filter(F.col("icao24").isNotNull())
    sightings = vectors.select("feed_id", "icao24", nearest_poll_time()).distinct()
    with_feed_count = sightings.withColumn(
        "feeds", F.count("*").over(Window.partitionBy("icao24", "poll"))
    )
    return with_feed_count.groupBy("feed_id").agg(
        F.count("*").alias("sightings"),
        F.count_if(F.col("feeds") == 1).alias("exclusive_sightings"),
        F.avg("feeds").alias("mean_feeds"),
    )


def message_delays(messages: DataFrame) -> DataFrame:
    """Summarize queue redeliveries and message delays per publish hour.

    The counts above each of ``DELAY_THRESHOLDS_S`` show the cost of an earlier or later cutoff for late data.
    """
    parsed = parse_snapshots(messages, "payload")
    deduplicated = parsed.groupBy("message_id", "published_at", "time").agg(
        F.count("*").alias("deliveries")
    )
    delay_s = seconds_between(snapshot_time(), "published_at")
    return deduplicated.groupBy(hour_start("published_at").alias("heure")).agg(
        F.count("*").alias("messages"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        F.count_if(delay_s.isNull()).alias("bad_messages"),
        F.count_if(delay_s < 0).alias("ahead_of_time"),
        *(
            F.count_if(delay_s > threshold_s).alias(name)
            for name, threshold_s in DELAY_THRESHOLDS_S.items()
        ),
        F.max(delay_s).alias("max_delay_s"),
    )


def reconcile_landing(polls: DataFrame, flights: DataFrame) -> DataFrame:
    """Count sightings (fetch_time, icao24) per hour found only in the landing zone, only in the table, or in both."""

    def select_sightings(df: DataFrame, is_landed: bool) -> DataFrame:
        return df.filter(F.col("icao24").isNotNull()).select(
            "fetch_time", "icao24", F.lit(is_landed).alias("landed")
        )

    sightings = select_sightings(decode_states(polls), True).union(
        select_sightings(flights, False)
    )
    source_flags = sightings.groupBy("fetch_time", "icao24").agg(
        F.bool_or("landed").alias("landed"), F.bool_or(~F.col("landed")).alias("stored")
    )
    is_landed = F.col("landed")
    is_stored = F.col("stored")
    hourly = source_flags.groupBy(fetch_hour()).agg(
        F.count_if(is_landed & is_stored).alias("in_both"),
        F.count_if(~is_stored).alias("only_landed"),
        F.count_if(~is_landed).alias("only_in_table"),
    )
    return hourly.withColumn("needs_backfill", F.col("only_landed") > 0)


def vector_field_profile(snapshots: DataFrame) -> DataFrame:
    """Count missing, null, uncastable and usable values for each state vector position."""
    vectors = snapshots.select(F.explode("states").alias("vector"))
    values = vectors.select(F.posexplode_outer("vector").alias("field_index", "value"))
    index = F.col("field_index")
    value = F.col("value")
    cast_failed = F.lit(False)
    for sql_type in sorted({field.type for field in VECTOR_FIELDS}):
        positions = [
            field.position for field in VECTOR_FIELDS if field.type == sql_type
        ]
        cast_failed = F.when(
            index.isin(positions), cast_string(value, sql_type).isNull()
        ).otherwise(cast_failed)
    counts = values.groupBy(index).agg(
        F.count("*").alias("present"),
        F.count(value).alias("filled"),
        F.count_if(value.isNotNull() & cast_failed).alias("unconvertible"),
    )
    # From here on there is one row per position. Every vector has either position 0 or, if empty, a null position.
    expected_positions = snapshots.sparkSession.range(VECTOR_LENGTH).select(
        F.col("id").cast("int").alias("field_index")
    )
    positions = counts.join(expected_positions, "field_index", "full").fillna(
        0, counts.columns[1:]
    )
    present_count = F.col("present")
    non_null_count = F.col("filled")
    total_vectors = F.sum(F.when(index.isNull() | (index == 0), present_count)).over(
        Window.partitionBy()
    )
    profile = positions.select(
        index,
        (total_vectors - present_count).alias("missing"),
        (present_count - non_null_count).alias("null_values"),
        "unconvertible",
        (non_null_count - F.col("unconvertible")).alias("usable"),
    )
    return profile.filter(index.isNotNull())
