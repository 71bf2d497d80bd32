"""Forecast hourly aircraft counts per country and in total.

A forecast is the product of the series level, the global seasonality (hour of day, and weekday or weekend)
and a per-series hour-of-day factor. That factor is shrunk towards 1, so low-traffic countries follow the
global seasonality while high-traffic countries keep their own.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import HOUR_S, truncate_to_hour, utc_date
from skytally.functions.fields import count_distinct_aircraft
from skytally.operators.filters import filter_by_fetch_time, filter_has_country
from skytally.operators.kpis import explode_country_and_total
from skytally.operators.series import hour_from_number, hour_number
from skytally.workspace import materialize

# Shrinkage prior: a series' hour-of-day factor gets 50% weight when this many aircraft are expected at that hour.
_PRIOR_AIRCRAFT = 30.0
# An hour with no aircraft is excluded from training as an outage if its hour-of-day mean is at least this high.
_OUTAGE_THRESHOLD = 5.0


def forecast_hourly_traffic(
    flights: DataFrame,
    start: datetime,
    horizon_hours: int = 72,
    history_hours: int = 264,
) -> DataFrame:
    """Return a ``forecast`` for each series and hour from ``start`` onwards, trained only on earlier rows.

    The total series is labelled ''. For comparison, ``actual`` is the observed count for the hour and
    ``baseline`` is the series' historical mean.
    """
    start_hour = int(truncate_to_hour(start).timestamp()) // HOUR_S
    hour = F.col("hour_number")
    actual = F.col("actual")
    is_history = hour < start_hour
    grid = materialize(
        build_hourly_count_grid(
            flights,
            start_hour - history_hours,
            start_hour,
            start_hour + horizon_hours - 1,
        )
    )

    # Safe to broadcast: the seasonal baseline has history_hours + horizon_hours rows regardless of input size.
    seasonal_df = grid.join(
        F.broadcast(
            _estimate_seasonal_baseline(
                grid.filter(F.col("origin_country") == ""), is_history
            )
        ),
        "hour_number",
    )
    series_window = Window.partitionBy("origin_country")
    hour_of_day_window = Window.partitionBy("origin_country", F.pmod(hour, 24))

    def sum_training_values(value: Column) -> Column:
        return F.sum(F.when(F.col("learned"), value).otherwise(0))

    level = F.try_divide(
        sum_training_values(actual).over(series_window),
        sum_training_values(F.col("rhythm")).over(series_window),
    )
    expected_df = seasonal_df.withColumn(
        "expected", F.coalesce(level * F.col("rhythm"), F.lit(0.0))
    )
    observed, expected = (
        sum_training_values(F.col(name)).over(hour_of_day_window) + _PRIOR_AIRCRAFT
        for name in ("actual", "expected")
    )
    predictions = expected_df.withColumns(
        {
            "baseline": F.avg(F.when(is_history, actual)).over(series_window),
            "forecast": F.col("expected") * observed / expected,
        }
    )
    return predictions.filter(~is_history).select(
        "origin_country", hour_from_number(), "actual", "baseline", "forecast"
    )


def build_hourly_count_grid(
    flights: DataFrame, first_train_hour: int, first_forecast_hour: int, last_hour: int
) -> DataFrame:
    """Count distinct aircraft per hour for each series seen before the forecast starts, filling gaps with 0."""
    hour = F.col("hour_number")
    train_start, end = (
        datetime.fromtimestamp(epoch_hour * HOUR_S, timezone.utc)
        for epoch_hour in (first_train_hour, last_hour + 1)
    )
    recent_flights = filter_by_fetch_time(flights, train_start, end).withColumn(
        "origin_country", F.explode(explode_country_and_total())
    )
    counts = recent_flights.groupBy("origin_country", hour_number()).agg(
        count_distinct_aircraft("actual")
    )
    # Older rows only establish that a series exists, so read just their country column.
    older_countries = (
        filter_has_country(filter_by_fetch_time(flights, None, train_start))
        .select("origin_country")
        .distinct()
    )
    existing_series = older_countries.union(
        flights.sparkSession.range(1).select(F.lit(""))
    )
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct(hour, "actual"))).alias(
        "by_hour"
    )
    by_series = counts.union(
        existing_series.select("*", F.lit(first_train_hour - 1), F.lit(0))
    ).groupBy("origin_country")
    known_series = by_series.agg(counts_by_hour, F.min(hour).alias("since")).filter(
        F.col("since") < first_forecast_hour
    )
    grid = known_series.withColumn(
        "hour_number",
        F.explode(F.sequence(F.lit(first_train_hour).cast("long"), F.lit(last_hour))),
    )
    return grid.select(
        "origin_country",
        hour,
        F.coalesce(F.try_element_at("by_hour", hour), F.lit(0)).alias("actual"),
    )


def _estimate_seasonal_baseline(
    total_series: DataFrame, is_history: Column
) -> DataFrame:
    """Return the total series' expected count (``rhythm``) and training flag (``learned``) for each hour."""
    actual = F.col("actual")
    hour_of_day_window = Window.partitionBy(F.pmod("hour_number", 24))
    day_type_window = Window.partitionBy(F.weekday(utc_date(hour_from_number())) >= 5)
    is_outage = (actual == 0) & (
        F.avg(F.when(is_history, actual)).over(hour_of_day_window) >= _OUTAGE_THRESHOLD
    )
    hourly_df = total_series.withColumn("learned", is_history & ~is_outage)
    hourly_df = hourly_df.withColumn(
        "usual", F.avg(F.when(F.col("learned"), actual)).over(hour_of_day_window)
    )
    observed, expected = (
        F.sum(F.when(F.col("learned"), F.col(name))).over(day_type_window)
        for name in ("actual", "usual")
    )
    seasonal_baseline = F.col("usual") * F.coalesce(
        F.try_divide(observed, expected), F.lit(1.0)
    )
    return hourly_df.select("hour_number", "learned", seasonal_baseline.alias("rhythm"))
