"""Approximate aggregations with known error bounds, using sketches whose size does not grow with the table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import enclosing_periods, fetch_hour, traffic_date
from skytally.functions.fields import has_position, state_rows
from skytally.operators.filters import filter_airborne_with_metrics
from skytally.operators.skew import Lookup

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def hourly_aircraft_sketches(flights: DataFrame, precision: int = 14) -> DataFrame:
    """Count the rows with an ICAO address per hour and build a HyperLogLog sketch of those addresses.

    The default precision uses at most 16 KB per hour and has a relative error of about 0.8%.
    """
    with_address = flights.filter(F.col("icao24").isNotNull())
    # Hash first because the sketch ignores empty strings, which count as an address here.
    sketch = F.hll_sketch_agg(F.xxhash64("icao24"), precision).alias("sketch")
    return with_address.groupBy(fetch_hour()).agg(state_rows(), sketch)


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per hour, day and month by merging the hourly sketches."""
    by_period = sketches.select("*", F.inline(enclosing_periods("heure"))).groupBy(
        "period", "period_start"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_aircraft")
    return by_period.agg(F.sum("state_rows").alias("state_rows"), estimate)


def metric_quantiles(flights: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles per day and metric, to within ``rank_error``."""
    metrics = ("baro_altitude", "velocity")
    probabilities = list(_QUANTILES.values())
    accuracy = math.ceil(1 / rank_error)
    by_day = filter_airborne_with_metrics(flights).groupBy(traffic_date())
    quantiles = by_day.agg(
        state_rows(),
        *(F.percentile_approx(m, probabilities, accuracy).alias(m) for m in metrics),
    )
    return quantiles.unpivot(
        ["traffic_date", "state_rows"], list(metrics), "metric", "values"
    ).select(
        "traffic_date",
        "metric",
        "state_rows",
        *(F.col("values")[i].alias(q) for i, q in enumerate(_QUANTILES)),
    )


def frequent_addresses(
    flights: DataFrame, share: float = 0.0015, fan_in: int = 512
) -> DataFrame:
    """Return the ICAO addresses estimated to account for more than ``share`` of the rows with an address.

    Each task builds a fixed-size frequent-items sketch. The sketches are merged in two stages, first in ``fan_in``
    groups, so no single task receives them all. The estimation error is less than a third of ``share``.
    """
    max_tracked = math.ceil(8 / share)
    top_k = math.ceil(2 / share)
    with_address = flights.filter(F.col("icao24").isNotNull())
    grouped = with_address.select(
        "icao24", (F.spark_partition_id() % fan_in).alias("branch")
    ).groupBy("branch")
    sketches = grouped.agg(
        state_rows(),
        F.expr(f"approx_top_k_accumulate(icao24, {max_tracked}) AS sketch"),
    )
    # Group by a constant so that input without addresses returns no rows; merging zero sketches would fail.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("state_rows").alias("state_rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) AS top"
        ),
    )
    frequent = merged.select("state_rows", F.inline("top")).filter(
        F.col("count") > F.col("state_rows") * share
    )
    return frequent.select(
        F.col("item").alias("icao24"), F.col("count").alias("approx_rows")
    )


def sample_map_points(
    flights: DataFrame, columns: Sequence[str], per_day: int = 500, seed: int = 0
) -> DataFrame:
    """Sample ``per_day`` positions per day, uniformly and without replacement, with inverse-probability weights.

    Each row gets a random value, and the rows with each day's lowest values are kept. A prefilter drops high values
    before the shuffle. It leaves about twice the sample size plus 200 rows, so the probability of keeping too few
    is below one in 10**40.
    """
    positions = flights.filter(has_position()).select(traffic_date(), *columns)
    daily_counts = Lookup(
        positions.groupBy("traffic_date").agg(state_rows()), "traffic_date"
    )
    randomized = daily_counts.join_to(positions.withColumn("draw", F.rand(seed)))
    total = F.col("state_rows")
    candidates = randomized.filter(F.col("draw") * total < 2 * per_day + 200)
    rank = F.row_number().over(Window.partitionBy("traffic_date").orderBy("draw"))
    sampled = candidates.withColumn("place", rank).filter(F.col("place") <= per_day)
    return sampled.select(
        "traffic_date",
        (total / F.least(total, F.lit(per_day))).alias("weight"),
        *columns,
    )
