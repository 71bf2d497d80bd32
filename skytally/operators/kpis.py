"""Traffic KPIs for the dashboard.

All are grouped aggregations. Spark partially aggregates before the shuffle and partitions distinct counts
by (group, address), so neither a busy hour nor a skewed address is concentrated in one task.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import (
    enclosing_periods,
    fetch_hour,
    partition_keys,
    traffic_date,
)
from skytally.functions.fields import (
    has_airborne_fix,
    has_country,
    mean_metrics,
    state_rows,
    count_distinct_aircraft,
)
from skytally.operators import filters
from skytally.schema import PARTITION_COLUMNS

ZONE_COUNT_COLUMN = "nombre_avions_uniques_zone_tls"


def unique_aircraft_hourly(flights: DataFrame) -> DataFrame:
    """Count distinct addresses for each hour with data. Addresses are not normalized, and nulls are ignored."""
    return _aggregate_hourly(flights, [count_distinct_aircraft()]).select(
        "heure", *PARTITION_COLUMNS, "nombre_avions_uniques"
    )


def aircraft_by_origin_hourly(flights: DataFrame) -> DataFrame:
    """Count distinct addresses per hour and country. An address reported under two countries counts in both."""
    hourly = _aggregate_hourly(
        filters.filter_has_country(flights),
        [count_distinct_aircraft()],
        "origin_country",
    )
    return hourly.select(*PARTITION_COLUMNS, "origin_country", "nombre_avions_uniques")


def avg_metrics_hourly(flights: DataFrame) -> DataFrame:
    """Average the altitude and speed of airborne rows per hour. All rows are weighted equally, including duplicates."""
    hourly = _aggregate_hourly(
        filters.filter_airborne_with_metrics(flights), mean_metrics()
    )
    return hourly.select(
        *PARTITION_COLUMNS, "altitude_moyenne_m", "vitesse_moyenne_mps"
    )


def zone_hourly(flights: DataFrame, wkt: str = filters.HOME_ZONE_WKT) -> DataFrame:
    """Count distinct addresses per hour inside a polygon or on its boundary, whether airborne or not."""
    hourly = _aggregate_hourly(
        filters.filter_by_zone(flights, wkt),
        [count_distinct_aircraft(ZONE_COUNT_COLUMN)],
    )
    return hourly.select(*PARTITION_COLUMNS, "heure", ZONE_COUNT_COLUMN)


def _aggregate_hourly(
    flights: DataFrame, measures: Sequence[Column], *keys: str
) -> DataFrame:
    """Aggregate ``measures`` by ``heure`` and ``keys``, including year, month, day and hour in the result.

    If the input has those partition columns, they are added to the grouping so that downstream filters prune partitions.
    """
    if set(PARTITION_COLUMNS) <= set(flights.columns):
        return flights.groupBy(*PARTITION_COLUMNS, fetch_hour(), *keys).agg(*measures)
    return (
        flights.groupBy(fetch_hour(), *keys)
        .agg(*measures)
        .select("*", *partition_keys("heure"))
    )


def hourly_summary(flights: DataFrame) -> DataFrame:
    """Return the row count, distinct aircraft count and mean metrics per hour."""
    return flights.groupBy(fetch_hour()).agg(
        state_rows(), count_distinct_aircraft(), *mean_metrics()
    )


def hourly_overview(flights: DataFrame) -> DataFrame:
    """Return all hourly KPIs: the summary metrics, distinct countries and distinct aircraft in the home zone."""
    country_count = F.count_distinct(
        F.when(has_country(), F.col("origin_country"))
    ).alias("countries")
    home_zone_count = F.count_distinct(F.when(F.col("in_zone"), F.col("icao24"))).alias(
        ZONE_COUNT_COLUMN
    )
    by_hour = filters.with_zone_flag(flights).groupBy(fetch_hour())
    return by_hour.agg(
        state_rows(),
        count_distinct_aircraft(),
        country_count,
        *mean_metrics(),
        home_zone_count
    )


def filtered_panel(
    flights: DataFrame, first_date: date, last_date: date, countries: Sequence[str]
) -> DataFrame:
    """Return hourly aircraft counts and mean metrics for a UTC date range, aggregated across ``countries``."""
    filtered = filters.filter_by_countries(
        filters.filter_by_fetch_date(flights, first_date, last_date), countries
    )
    return hourly_summary(filtered).drop("state_rows")


def country_share(flights: DataFrame) -> DataFrame:
    """Count distinct aircraft per day and country, with each country's daily share and rank."""
    identified_flights = filters.filter_has_country(flights).filter(
        F.col("icao24").isNotNull()
    )
    counts = identified_flights.groupBy(traffic_date(), "origin_country").agg(
        count_distinct_aircraft()
    )
    aircraft_count = F.col("nombre_avions_uniques")
    day_window = Window.partitionBy("traffic_date")
    return counts.select(
        "*",
        (aircraft_count / F.sum(aircraft_count).over(day_window)).alias("share"),
        F.rank().over(day_window.orderBy(aircraft_count.desc())).alias("country_rank"),
    )


def density_grid(
    flights: DataFrame, cells_per_degree: int = 8, band_m: int = 1000
) -> DataFrame:
    """Aggregate airborne traffic by grid cell and altitude band."""
    by_cell = flights.filter(has_airborne_fix()).groupBy(
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        F.floor(F.col("baro_altitude") / band_m).alias("altitude_band"),
    )
    return by_cell.agg(
        state_rows(),
        count_distinct_aircraft(),
        F.avg("velocity").alias("vitesse_moyenne_mps"),
    )


def explode_country_and_total() -> Column:
    """Return an array of a row's rollup labels: '' for the total, plus its country if it has one."""
    return F.when(has_country(), F.array(F.lit(""), "origin_country")).otherwise(
        F.array(F.lit(""))
    )


def traffic_rollup(flights: DataFrame) -> DataFrame:
    """Compute exact distinct aircraft counts by hour, day and month, per country and in total.

    Rows are pre-aggregated by address, country and hour, then repartitioned by address and month before
    being exploded into the six rollup levels, so the exploded rows are re-aggregated without a shuffle.
    """
    hourly = flights.groupBy("icao24", "origin_country", fetch_hour()).agg(state_rows())
    year, month, _, _ = partition_keys("heure")
    repartitioned = hourly.select("*", year, month).repartition(
        "icao24", "year", "month"
    )
    exploded = repartitioned.select("*", F.inline(enclosing_periods("heure")))
    exploded = exploded.withColumn(
        "origin_country", F.explode(explode_country_and_total())
    )
    rollup_keys = ["period", "period_start", "origin_country"]
    row_count = F.sum("state_rows").alias("state_rows")
    per_aircraft = exploded.groupBy("icao24", "year", "month", *rollup_keys).agg(
        row_count
    )
    return per_aircraft.groupBy(*rollup_keys).agg(
        row_count, F.count("icao24").alias("nombre_avions_uniques")
    )
