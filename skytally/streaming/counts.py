"""Streaming KPIs with exact distinct counts.

The state ledgers store one entry per group and ICAO24 address, not per state vector. A redelivered message
produces the same entries as its first delivery, so it does not affect the distinct counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import (
    HOUR_CLOSE_OFFSET_S,
    DAY_S,
    HOUR_S,
    ONE_HOUR,
    fetch_hour,
    hour_start,
    epoch_period_index,
    seconds_between,
)
from skytally.functions.fields import (
    normalize_icao24,
    has_flight_metrics,
    is_airborne,
    is_emergency,
    count_distinct_aircraft,
)
from skytally.operators.filters import filter_has_country
from skytally.operators.register import current_records, with_airline_name
from skytally.operators.skew import Lookup
from skytally.operators.snapshots import decode_states, parse_snapshots, snapshot_hour
from skytally.operators.zones import ZoneIndex
from skytally.streaming.job import PeriodicSummary
from skytally.streaming.loaders import SideOutput, deduplicate_messages, message_vectors
from skytally.workspace import cached

_SLIDE_S, _SLIDES = 600, 6


def _vectors_with_address(messages: DataFrame) -> DataFrame:
    return message_vectors(messages).filter(F.col("icao24").isNotNull())


class UniqueHourly(PeriodicSummary):
    """Count distinct aircraft per hour, using only messages published before the hourly window closed.

    Late messages are counted and written to a side output. Lateness is based on published_at, so the
    result does not depend on processing time.
    """

    result_schema = "heure timestamp, nombre_avions_uniques bigint, late_vectors bigint"
    time_column = "heure"
    merges = {"late_vectors": F.sum}

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        state_dir: str,
        late_dir: str,
        period_s: int = HOUR_S,
    ):
        super().__init__(spark, table_dir, state_dir, period_s)
        self.late_messages = SideOutput(spark, late_dir)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_late = (
            seconds_between(snapshot_hour(), "published_at") >= HOUR_CLOSE_OFFSET_S
        )
        parsed = parse_snapshots(deduplicate_messages(self, batch, batch_id), "payload")
        with cached(parsed.withColumn("late", is_late)) as messages:
            self.late_messages.add(
                messages.filter("late").withColumn("reason", F.lit("late")),
                self.load_id(batch_id),
            )
            super().apply_batch(messages, batch_id)

    def reduce(self, batch: DataFrame) -> DataFrame:
        on_time_address = F.when(~F.col("late"), F.col("icao24")).alias("icao24")
        grouped = decode_states(batch, ["late"]).groupBy(fetch_hour(), on_time_address)
        return grouped.agg(F.count_if("late").alias("late_vectors"))

    def combine(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy("heure").agg(
            count_distinct_aircraft(), F.sum("late_vectors").alias("late_vectors")
        )


class SlidingUnique(PeriodicSummary):
    """Count distinct aircraft, total and airborne, over 60-minute windows that slide every 10 minutes.

    Each entry covers one address and the six windows starting in one hour, with window membership stored as a bitmask.
    """

    result_schema = """
        period_start timestamp, period_end timestamp, nombre_avions_uniques bigint, airborne_aircraft bigint
    """
    time_column = "period_start"
    merges = dict.fromkeys(("seen", "airborne"), F.bit_or)

    def reduce(self, batch: DataFrame) -> DataFrame:
        slide_index = F.pmod(epoch_period_index("fetch_time", _SLIDE_S), _SLIDES).cast(
            "int"
        )
        window_mask = F.call_function("shiftleft", F.lit(2), slide_index) - 1
        hour = hour_start("fetch_time")
        masks_by_hour = F.create_map(
            hour, window_mask, hour - F.lit(ONE_HOUR), 2**_SLIDES - 1 - window_mask
        )
        vectors = _vectors_with_address(batch).select(
            "*", F.explode(masks_by_hour).alias("period_start", "bits")
        )
        bits = F.col("bits")
        grouped = vectors.filter(bits > 0).groupBy("period_start", "icao24")
        return grouped.agg(
            F.bit_or(bits).alias("seen"),
            F.bit_or(F.when(is_airborne(), bits)).alias("airborne"),
        )

    def combine(self, entries: DataFrame) -> DataFrame:
        def aggregate_window(slide_index: int) -> Column:
            start = F.unix_seconds("period_start") + slide_index * _SLIDE_S
            total, airborne = (
                F.count_if(F.col(name).bitwiseAND(1 << slide_index) > 0)
                for name in self.merges
            )
            values = (
                F.timestamp_seconds(start),
                F.timestamp_seconds(start + HOUR_S),
                total,
                airborne,
            )
            return F.struct(
                *(
                    value.alias(name)
                    for value, name in zip(values, self.table.schema.names)
                )
            )

        aircraft = entries.groupBy("period_start", "icao24").agg(
            *(F.bit_or(name).alias(name) for name in self.merges)
        )
        hourly = aircraft.groupBy("period_start").agg(
            F.array(*map(aggregate_window, range(_SLIDES))).alias("periods")
        )
        return hourly.select(F.inline("periods")).filter(
            F.col("nombre_avions_uniques") > 0
        )


class CountryKpis(PeriodicSummary):
    """Compute distinct aircraft counts and mean metrics per hour and country from a stream of flight rows."""

    result_schema = """
        heure timestamp, origin_country string, nombre_avions_uniques bigint,
        altitude_moyenne_m double, vitesse_moyenne_mps double
    """
    time_column = "heure"
    input_columns = (
        "fetch_time",
        "icao24",
        "origin_country",
        "baro_altitude",
        "on_ground",
        "velocity",
    )
    merges = dict.fromkeys(("measured", "baro_altitude", "velocity"), F.sum)

    def reduce(self, batch: DataFrame) -> DataFrame:
        has_metrics = has_flight_metrics()
        sums = (
            F.sum(F.when(has_metrics, F.col(name))).alias(name)
            for name in ("baro_altitude", "velocity")
        )
        grouped = filter_has_country(batch).groupBy(
            fetch_hour(), "origin_country", "icao24"
        )
        return grouped.agg(F.count_if(has_metrics).alias("measured"), *sums)

    def combine(self, entries: DataFrame) -> DataFrame:
        def mean(name: str) -> Column:
            return F.try_divide(F.sum(name), F.sum("measured"))

        return entries.groupBy("heure", "origin_country").agg(
            count_distinct_aircraft(),
            mean("baro_altitude").alias("altitude_moyenne_m"),
            mean("velocity").alias("vitesse_moyenne_mps"),
        )


class ZonesHourly(PeriodicSummary):
    """Count distinct aircraft per zone and hour. The zone index is built once, when the job is created."""

    result_schema = "zone_id bigint, heure timestamp, nombre_avions_uniques bigint"
    time_column = "heure"
    merges = {}

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        state_dir: str,
        zones: DataFrame,
        period_s: int = HOUR_S,
    ):
        super().__init__(spark, table_dir, state_dir, period_s)
        self._zones = ZoneIndex(zones)

    def reduce(self, batch: DataFrame) -> DataFrame:
        return (
            self._zones.locate(_vectors_with_address(batch))
            .select("zone_id", fetch_hour(), "icao24")
            .distinct()
        )

    def combine(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy("zone_id", "heure").agg(count_distinct_aircraft())


class EmergencyAlerts(PeriodicSummary):
    """Emit one alert per aircraft, emergency code and hour, enriched with the registration and airline.

    ``raised_in_batch`` never changes, so consumers can use it to notify only once per alert. A late message can
    still update ``first_seen`` to an earlier time.
    """

    result_schema = """
        icao24 string, squawk string, heure timestamp, first_seen timestamp,
        registration string, airline_name string, raised_in_batch int
    """
    time_column = "heure"
    merges = dict.fromkeys(("first_seen", "raised_in_batch"), F.min)

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        state_dir: str,
        register: DataFrame,
        airlines: DataFrame,
    ):
        super().__init__(spark, table_dir, state_dir, period_s=DAY_S)
        fleet = with_airline_name(current_records(register), airlines)
        self._fleet = Lookup(
            fleet.select(
                F.col("address").alias("icao24"), "registration", "airline_name"
            ),
            "icao24",
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().apply_batch(
            message_vectors(batch).withColumn("raised_in_batch", F.lit(batch_id)),
            batch_id,
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        emergencies = batch.filter(is_emergency() & normalize_icao24().isNotNull())
        grouped = emergencies.groupBy(
            normalize_icao24().alias("icao24"),
            "squawk",
            fetch_hour(),
            "raised_in_batch",
        )
        return grouped.agg(F.min("fetch_time").alias("first_seen"))

    def combine(self, entries: DataFrame) -> DataFrame:
        alerts = entries.groupBy("icao24", "squawk", "heure").agg(
            F.min("first_seen").alias("first_seen"),
            F.min("raised_in_batch").alias("raised_in_batch"),
        )
        return self._fleet.join_to(alerts, "left")
