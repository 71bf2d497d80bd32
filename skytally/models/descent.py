"""Predict the time until a descending aircraft is reported on the ground.

A landing is only observed at the next poll, so delays cluster at multiples of the poll interval and a mean would
fall between them. A regression tree groups the descents, and each leaf predicts its median delay.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import utc_timestamp_lit, seconds_between
from skytally.functions.fields import POLL_INTERVAL_S, has_flight_metrics
from skytally.operators.timelines import with_next_time
from skytally.operators.tracks import POINT_KEY, distinct_points
from skytally.workspace import materialize_and_sum

MAX_DELAY_S = 3600


def label_descents(flights: DataFrame) -> DataFrame:
    """Return descending points whose aircraft is on the ground within an hour, with the delay as ``actual_s``."""
    points = distinct_points(
        flights, "baro_altitude", "on_ground", "velocity", "vertical_rate"
    )
    is_descending = has_flight_metrics() & (F.col("vertical_rate") < -1)
    candidates = points.filter(is_descending | F.col("on_ground"))
    points_with_ground_time = with_next_time(
        candidates, ["icao24"], "time_position", F.col("on_ground"), MAX_DELAY_S
    )
    descents = points_with_ground_time.filter(
        is_descending & F.col("next_time").isNotNull()
    )
    return descents.withColumn(
        "actual_s", seconds_between("time_position", "next_time")
    )


def predict_time_to_ground(
    flights: DataFrame, train_cutoff: datetime, seed: int = 0
) -> DataFrame:
    """Return descents with ``predicted_s`` from single-point features, training on those before ``train_cutoff``."""
    glide_s = F.greatest(F.col("baro_altitude") / -F.col("vertical_rate"), F.lit(0.0))
    since_poll_s = F.pmod(
        F.unix_seconds("time_position") + POLL_INTERVAL_S // 2, POLL_INTERVAL_S
    )
    features = F.array(
        glide_s,
        glide_s + since_poll_s,
        since_poll_s,
        "baro_altitude",
        "vertical_rate",
        "velocity",
    )
    is_train = F.col("time_position") < utc_timestamp_lit(train_cutoff)
    examples, train_count = materialize_and_sum(
        label_descents(flights).select(
            *POINT_KEY, "actual_s", features.alias("inputs")
        ),
        is_train.cast("int"),
    )
    if train_count:
        features_df = examples.withColumn("features", array_to_vector("inputs"))
        tree = DecisionTreeRegressor(
            labelCol="actual_s",
            leafCol="leaf",
            maxDepth=6,
            maxBins=128,
            minInstancesPerNode=10,
            seed=seed,
        )
        leaf_assignments = tree.fit(features_df.filter(is_train)).transform(features_df)
        leaf_medians = (
            leaf_assignments.filter(is_train)
            .groupBy("leaf")
            .agg(F.median("actual_s").alias("predicted_s"))
        )
        # Safe to broadcast: a tree of this depth has at most 64 leaves.
        predictions = leaf_assignments.join(F.broadcast(leaf_medians), "leaf", "left")
    else:
        predictions = examples.withColumn(
            "predicted_s", F.least(F.col("inputs")[0], F.lit(MAX_DELAY_S))
        )
    split = F.when(is_train, "train").otherwise("test")
    return predictions.select(
        *POINT_KEY, "actual_s", split.alias("split"), "predicted_s"
    )
