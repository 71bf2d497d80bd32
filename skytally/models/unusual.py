"""Score flights for anomalies against the typical path, altitude and speed on their route."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.models.profiles import FLIGHT_ID_COLUMNS, MIN_LINE_LENGTH_M
from skytally.operators.sequences import number_rows
from skytally.operators.skew import Lookup
from skytally.workspace import materialize

# Deviations this small are insignificant even if peer flights barely vary. Units: fraction of length, metres and m/s.
_NOISE_FLOORS = {"path": 0.02, "altitude": 600.0, "speed": 15.0}


def score_unusual_flights(profiles: DataFrame, min_flights: int = 8) -> DataFrame:
    """Rank flights by how far their path, altitude and speed deviate from their peers; rank 1 is the most anomalous.

    At each gate the baseline is the interquartile range (IQR) of the route's flights, and a flight's score is its mean
    distance outside that range relative to its width. Flights on routes with fewer than ``min_flights`` are compared
    with all flights of similar length instead. So are flights with an unknown endpoint, but their path is not scored,
    as they have no expected route. Unscored metrics are null, and a flight with no scored metric has a null rank.
    """
    full_profiles = materialize(
        profiles.filter(F.col("part") == "whole").select(
            *FLIGHT_ID_COLUMNS, "route", "flown_m", "gates"
        )
    )
    origin = F.col("route.origin_zone_id")
    destination = F.col("route.destination_zone_id")
    has_endpoints = origin.isNotNull() & destination.isNotNull()
    busy_routes = Lookup(
        full_profiles.filter(has_endpoints)
        .groupBy("route")
        .count()
        .filter(F.col("count") >= min_flights),
        "route",
    )
    route_key = F.when(F.col("count").isNotNull(), F.to_json("route"))
    length_bucket = F.floor(2 * F.log2(F.greatest("flown_m", F.lit(MIN_LINE_LENGTH_M))))
    fallback_key = F.struct(
        length_bucket, origin.isNull(), destination.isNull(), origin == destination
    ).cast("string")
    gate_crossings = busy_routes.join_to(full_profiles, "left").select(
        *FLIGHT_ID_COLUMNS,
        "route",
        F.array_compact(F.array(route_key, fallback_key)).alias("groups"),
        F.inline_outer("gates"),
    )
    gate_crossings = gate_crossings.withColumn(
        "path", F.when(has_endpoints, F.col("path"))
    )
    quartiles = (
        F.percentile_approx(name, [0.25, 0.75], 1000).alias(f"usual_{name}")
        for name in _NOISE_FLOORS
    )
    baselines = (
        gate_crossings.withColumn("peers", F.explode("groups"))
        .groupBy("peers", "gate")
        .agg(*quartiles)
    )
    with_baselines = Lookup(baselines, "peers", "gate").join_to(
        gate_crossings.withColumn("peers", F.col("groups")[0]), "left"
    )
    compared_with = (
        F.when(F.size("groups") > 1, "route")
        .otherwise("similar_length")
        .alias("compared_with")
    )
    scores = with_baselines.groupBy(*FLIGHT_ID_COLUMNS, "route", compared_with).agg(
        *map(_anomaly_score, _NOISE_FLOORS)
    )
    return _rank_by_score(
        scores.select(*FLIGHT_ID_COLUMNS, "route.*", *scores.columns[4:]),
        list(_NOISE_FLOORS),
    )


def _anomaly_score(name: str) -> Column:
    value = F.col(name)
    q1 = F.col(f"usual_{name}")[0]
    q3 = F.col(f"usual_{name}")[1]
    deviation = F.abs(value - F.greatest(q1, F.least(value, q3)))
    return F.avg(deviation / (q3 - q1 + _NOISE_FLOORS[name])).alias(f"{name}_score")


def _rank_by_score(scores: DataFrame, metrics: Sequence[str]) -> DataFrame:
    named_scores = (
        F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("name"))
        for name in metrics
    )
    top_metric = F.greatest(*named_scores)
    sum_squares = sum(F.zeroifnull(f"{name}_score") ** 2 for name in metrics)
    score = F.when(top_metric["score"].isNotNull(), F.sqrt(sum_squares))
    totals = scores.withColumns(
        {"score": score, "reason": F.when(score > 0, top_metric["name"])}
    )
    with_sort_keys = materialize(
        totals.withColumns(
            {"list": F.lit(0), "oddest_first": -F.coalesce("score", F.lit(-1.0))}
        )
    )
    ranked = number_rows(with_sort_keys, ["list"], ["oddest_first", *FLIGHT_ID_COLUMNS])
    rank = F.when(F.col("score").isNotNull(), F.col("sequence_num"))
    return ranked.select(rank.alias("unusual_rank"), *totals.columns)
