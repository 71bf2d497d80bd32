"""Gap-filled hourly time series of aircraft counts.

Flight rows are first aggregated to one row per hour, so unpartitioned windows process only 8,760 rows
per year of history regardless of traffic volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import HOUR_S, epoch_period_index
from skytally.functions.fields import count_distinct_aircraft


def hour_number() -> Column:
    return epoch_period_index("fetch_time", HOUR_S).alias("hour_number")


def hour_from_number() -> Column:
    return F.timestamp_seconds(F.col("hour_number") * HOUR_S).alias("heure")


def _fill_missing_hours(counts: DataFrame) -> DataFrame:
    """Add a row of zero counts for each missing hour between the first and the last."""
    hour = F.col("hour_number")
    fill_end = F.coalesce(F.lead(hour).over(Window.orderBy(hour)) - 1, hour)
    exploded = counts.withColumn("until", fill_end).withColumn(
        "filled", F.explode(F.sequence(hour, "until"))
    )
    measures = [name for name in counts.columns if name != "hour_number"]
    zero_filled = (
        F.when(F.col("filled") == hour, F.col(name)).otherwise(0).alias(name)
        for name in measures
    )
    return exploded.select(F.col("filled").alias("hour_number"), *zero_filled)


def rolling_unique_aircraft(flights: DataFrame) -> DataFrame:
    """Return hourly, rolling 24-hour, first-seen and cumulative distinct aircraft counts for each hour.

    To avoid exploding each sighting into 24 windows, the rolling count is a running sum: an aircraft adds 1 when
    it first appears or returns after more than 24 hours, and subtracts 1 once it has been absent for 24 hours.
    """
    hour = F.col("hour_number")
    sightings = flights.select("icao24", hour_number()).distinct()
    aircraft_window = Window.partitionBy("icao24").orderBy(hour)
    with_gaps = sightings.withColumns(
        {
            "since": hour - F.lag(hour).over(aircraft_window),
            "until": F.lead(hour).over(aircraft_window) - hour,
        }
    )

    def count_aircraft_if(condition: Column) -> Column:
        return F.count(F.when(condition, F.col("icao24")))

    gap_before = F.col("since")
    gap_after = F.col("until")
    counts = with_gaps.groupBy(hour).agg(
        F.count("icao24").alias("nombre_avions_uniques"),
        count_aircraft_if(gap_before.isNull()).alias("new_aircraft"),
        count_aircraft_if(gap_before.isNull() | (gap_before > 24)).alias("returning"),
        count_aircraft_if(gap_after.isNull() | (gap_after > 24)).alias("leaving"),
    )
    running_window = Window.orderBy(hour)
    expired_count = F.sum("leaving").over(
        running_window.rangeBetween(Window.unboundedPreceding, -24)
    )
    return _fill_missing_hours(counts).select(
        hour_from_number(),
        "nombre_avions_uniques",
        (
            F.sum("returning").over(running_window)
            - F.coalesce(expired_count, F.lit(0))
        ).alias("aircraft_24h"),
        "new_aircraft",
        F.sum("new_aircraft").over(running_window).alias("aircraft_so_far"),
    )


def traffic_alerts(
    flights: DataFrame, lookback_days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Compare each hour's count with the median for the same hour over the previous ``lookback_days`` days."""
    series = _fill_missing_hours(
        flights.groupBy(hour_number()).agg(count_distinct_aircraft())
    )
    count = F.col("nombre_avions_uniques")
    baseline = F.col("usual")
    same_hour_window = (
        Window.partitionBy(F.pmod("hour_number", 24))
        .orderBy("hour_number")
        .rowsBetween(-lookback_days, -1)
    )
    with_baseline = (
        series.withColumn(
            "before", F.array_sort(F.collect_list(count).over(same_hour_window))
        )
        .filter(F.size("before") == lookback_days)
        .withColumn("usual", F.col("before")[lookback_days // 2])
    )
    status = (
        F.when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
        .otherwise("normal")
    )
    return with_baseline.select(
        hour_from_number(), count, baseline, status.alias("status")
    )
