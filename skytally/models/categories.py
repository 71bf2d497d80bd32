"""Classify aircraft by flight behaviour to impute categories missing from the register."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.fields import normalize_icao24, normalize_callsign
from skytally.models.plausible import plausible
from skytally.operators.filters import filter_airborne_with_metrics
from skytally.operators.register import AIRLINE_CALLSIGN_PATTERN, aircraft_categories
from skytally.workspace import materialize

# Labelled addresses with these suffixes form the test set, so accuracy can be measured from the output.
HOLDOUT_SUFFIXES = ("0", "1", "2", "3")


def build_aircraft_features(flights: DataFrame) -> DataFrame:
    """Aggregate speed, altitude, vertical rate and callsign features into one row per address."""
    altitude, speed, vertical_rate = map(
        plausible, ("baro_altitude", "velocity", "vertical_rate")
    )

    def average_in_cruise(value: Column) -> Column:
        return F.coalesce(F.avg(F.when(F.abs(vertical_rate) < 1, value)), F.max(value))

    feature_exprs = {
        "cruise_speed": average_in_cruise(speed),
        "cruise_altitude": average_in_cruise(altitude),
        "top_speed": F.max(speed),
        "top_altitude": F.max(altitude),
        "mean_speed": F.avg(speed),
        "climb_rate": F.avg(F.when(vertical_rate >= 1, vertical_rate)),
        "sink_rate": F.avg(F.when(vertical_rate <= -1, -vertical_rate)),
        "airline_share": F.avg(
            normalize_callsign().rlike(AIRLINE_CALLSIGN_PATTERN).cast("int")
        ),
    }
    by_address = filter_airborne_with_metrics(flights).groupBy(
        normalize_icao24().alias("address")
    )
    features_df = by_address.agg(
        *(expr.alias(name) for name, expr in feature_exprs.items())
    )
    return features_df.filter(F.col("address").isNotNull()).fillna(-1.0)


def classify_aircraft_category(
    flights: DataFrame, register: DataFrame, types: DataFrame, seed: int = 0
) -> DataFrame:
    """Return the registered category, dataset split and random forest prediction for each airborne address."""
    features_df = build_aircraft_features(flights)
    is_holdout = F.right("address", F.lit(1)).isin(*HOLDOUT_SUFFIXES)
    split = (
        F.when(F.col("category").isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    aircraft = materialize(
        features_df.join(
            aircraft_categories(register, types), "address", "left"
        ).withColumn("split", split)
    )
    train_df = aircraft.filter(F.col("split") == "train")

    categories = sorted(
        row.category for row in train_df.select("category").distinct().collect()
    )
    if len(categories) < 2:
        predictions = aircraft.withColumn(
            "predicted_category", F.lit(min(categories, default=None)).cast("string")
        )
    else:
        stages = [
            StringIndexerModel.from_labels(
                categories, "category", "label", handleInvalid="keep"
            ),
            VectorAssembler(inputCols=features_df.columns[1:], outputCol="features"),
            RandomForestClassifier(numTrees=60, maxDepth=7, maxBins=64, seed=seed),
            IndexToString(
                inputCol="prediction", outputCol="predicted_category", labels=categories
            ),
        ]
        predictions = Pipeline(stages=stages).fit(train_df).transform(aircraft)
    return predictions.select(
        F.col("address").alias("icao24"), "category", "split", "predicted_category"
    )
