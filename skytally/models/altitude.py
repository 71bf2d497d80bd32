"""Estimate geometric altitude from barometric altitude.

The two differ by an offset and by a factor that depends on air temperature, with latitude used as a
proxy. When the barometric value is implausible, speed is the best remaining predictor.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import utc_timestamp_lit
from skytally.functions.fields import has_position, is_airborne
from skytally.models.plausible import PLAUSIBLE_RANGES, is_plausible, plausible

# Weather cannot explain a larger gap between the two altitudes, so such rows are excluded from training.
_MAX_GAP_M = 1500.0


def impute_geo_altitude(flights: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Return airborne rows with ``estimated_geo_altitude`` from a linear fit on rows before ``train_cutoff``."""
    geo_altitude = F.col("geo_altitude")
    is_baro_plausible = is_plausible("baro_altitude")
    is_before_cutoff = F.col("fetch_time") < utc_timestamp_lit(train_cutoff)
    split = (
        F.when(geo_altitude.isNull(), "missing")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    reports = flights.filter(is_airborne() & F.col("baro_altitude").isNotNull())

    baseline = F.coalesce(plausible("baro_altitude"), F.lit(0.0))
    residual = geo_altitude - baseline
    features = _build_features(is_baro_plausible)
    has_valid_label = F.when(
        is_baro_plausible, F.abs(residual) <= _MAX_GAP_M
    ).otherwise(geo_altitude.between(*PLAUSIBLE_RANGES["baro_altitude"]))
    train_reports = reports.filter(is_before_cutoff & has_valid_label)
    train_df = train_reports.select(
        array_to_vector(F.array(*features)).alias("features"), residual.alias("label")
    )

    estimate = baseline
    if not train_df.isEmpty():
        model = LinearRegression(regParam=1e-6, solver="normal").fit(train_df)
        estimate += (
            sum(
                feature * float(weight)
                for feature, weight in zip(features, model.coefficients)
            )
            + model.intercept
        )
    report_columns = ["fetch_time", "icao24", "baro_altitude", "geo_altitude"]
    return reports.select(
        *report_columns, split.alias("split"), estimate.alias("estimated_geo_altitude")
    )


def _build_features(is_baro_plausible: Column) -> list[Column]:
    """Build non-null feature columns: one set for plausible barometric altitudes and one for implausible ones."""
    has_valid_position = has_position() & (
        (F.col("latitude") != 0) | (F.col("longitude") != 0)
    )
    centred_latitude = F.when(has_valid_position, F.abs("latitude") - 45)
    baro_altitude = F.col("baro_altitude")
    baro_features = [baro_altitude, centred_latitude, baro_altitude * centred_latitude]
    fallback_features = [F.lit(1.0), plausible("velocity")]
    features = [
        *(F.when(is_baro_plausible, feature) for feature in baro_features),
        *(F.when(~is_baro_plausible, feature) for feature in fallback_features),
    ]
    return [F.coalesce(feature, F.lit(0.0)) for feature in features]
