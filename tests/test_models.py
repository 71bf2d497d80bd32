"""Tests for model accuracy on held-out data and behaviour with little or no training data."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.functions.clock import utc_timestamp_lit
from skytally.models import altitude, categories, descent, forecast, phases
from skytally.queries import learning
from skytally.sources.dataset import read_flights
from tests.builders import (
    at,
    count_occurrences,
    make_flights_df,
    make_df,
    collect_records,
    state,
)
from tests.comparison import assert_same_rows, run_sql

CUTOFF = learning.LEARN_BEFORE


def modify_flights_after_cutoff(spark, data_dir, column, value):
    is_held_out = F.col("fetch_time") >= utc_timestamp_lit(CUTOFF)
    return read_flights(spark, data_dir).withColumn(
        column, F.when(is_held_out, value).otherwise(F.col(column))
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, data_dir):
    result = learning.forecast_hourly_traffic(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("forecast"),
        run_sql(learning.ACTUAL_AND_BASELINE_TRAFFIC_SQL, data_dir),
    )
    pdf = result.to_pandas()
    assert (pdf.forecast >= 0).all()
    assert np.linalg.norm(pdf.forecast - pdf.actual) <= 0.85 * np.linalg.norm(
        pdf.baseline - pdf.actual
    )
    masked_result_df = forecast.forecast_hourly_traffic(
        modify_flights_after_cutoff(spark, data_dir, "icao24", None), CUTOFF
    )
    assert_same_rows(masked_result_df.drop("actual"), result.drop_columns("actual"))


def test_category_classifier_meets_accuracy_threshold_on_held_out_aircraft(
    spark, data_dir
):
    result = learning.classify_aircraft_category(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("predicted_category"),
        run_sql(learning.LABELLED_AIRCRAFT_SQL, data_dir),
    )
    pdf = result.to_pandas()
    test_pdf = pdf[pdf.split == "test"]
    assert len(test_pdf) >= 30
    assert (test_pdf.predicted_category == test_pdf.category).mean() >= 0.7
    assert pdf.predicted_category.isin(pdf[pdf.split == "train"].category).all()


def test_altitude_imputation_beats_barometric_baseline_without_target_leakage(
    spark, data_dir
):
    result = learning.impute_geo_altitude(spark, data_dir).toArrow()
    pdf = result.to_pandas()
    test_pdf = pdf[pdf.split == "test"]
    errors = (
        test_pdf[["estimated_geo_altitude", "baro_altitude"]]
        .sub(test_pdf.geo_altitude, axis=0)
        .abs()
        .median()
    )
    assert np.isfinite(pdf.estimated_geo_altitude).all()
    assert errors.estimated_geo_altitude <= 0.35 * errors.baro_altitude
    masked_result_df = altitude.impute_geo_altitude(
        modify_flights_after_cutoff(spark, data_dir, "geo_altitude", 0.0), CUTOFF
    )
    assert_same_rows(
        masked_result_df.drop("geo_altitude", "split"),
        result.drop_columns(["geo_altitude", "split"]),
    )


def test_time_to_ground_model_halves_median_baseline_error(spark, data_dir):
    result = learning.predict_time_to_ground(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("predicted_s"),
        run_sql(learning.ACTUAL_TIME_TO_GROUND_SQL, data_dir),
    )
    pdf = result.to_pandas()
    test_pdf = pdf[pdf.split == "test"]
    train_median = pdf[pdf.split == "train"].actual_s.median()
    assert (pdf.predicted_s >= 0).all()
    assert (test_pdf.predicted_s - test_pdf.actual_s).abs().median() <= (
        test_pdf.actual_s - train_median
    ).abs().median() / 2


def test_five_phases_explain_most_of_the_variance(spark, data_dir):
    pdf = learning.cluster_flight_phases(spark, data_dir).toArrow().to_pandas()
    metrics = pdf[list(phases.METRICS)]
    scaled = (metrics - metrics.mean()) / metrics.std(ddof=0)
    assert (
        np.square(scaled - scaled.groupby(pdf.phase).transform("mean"))
        .to_numpy()
        .mean()
        <= 0.3
    )
    assert list(pdf.groupby("phase").baro_altitude.mean().sort_values().index) == [
        0,
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("altitudes", [[], [100.0], [0.0, 0.1, 0.2, 0.3, 10_000.0]])
def test_small_input_gets_one_phase_per_distinct_report(spark, altitudes):
    flights_df = make_flights_df(
        spark,
        [state(baro_altitude=value) for value in [*altitudes, 30_000.0, None] * 2],
    )
    assert count_occurrences(
        phases.cluster_flight_phases(flights_df), "phase", "baro_altitude"
    ) == dict.fromkeys(enumerate(altitudes), 2)


@pytest.mark.parametrize(
    "learn_before",
    [datetime(2000, 1, 1), datetime(2100, 1, 1)],
    ids=["no_rows", "one_row"],
)
def test_models_predict_with_little_or_no_training_data(spark, learn_before):
    outlier = {"fetch_time": at(), "on_ground": False, "baro_altitude": 1e300}
    flights_df = make_flights_df(
        spark,
        [state(vertical_rate=-10.0), state(time=at(0, 15), on_ground=True), outlier],
    )
    estimates = count_occurrences(
        altitude.impute_geo_altitude(flights_df, learn_before), "estimated_geo_altitude"
    )
    assert estimates.total() == 2 and np.isfinite(list(estimates)).all()
    assert count_occurrences(
        descent.predict_time_to_ground(flights_df, learn_before),
        "actual_s",
        "predicted_s",
    ) == {(900, 900.0): 1}
    assert count_occurrences(
        forecast.forecast_hourly_traffic(flights_df, learn_before), "forecast"
    ).keys() == {0.0}


def test_predicted_category_is_null_without_labels(spark):
    lookup_dfs = (
        make_df(spark, name, []) for name in ("aircraft_register", "aircraft_types")
    )
    result_df = categories.classify_aircraft_category(
        make_flights_df(spark, [state(" AB"), state(" ")]), *lookup_dfs
    )
    assert collect_records(result_df) == [
        {
            "icao24": "ab",
            "category": None,
            "split": "unlabelled",
            "predicted_category": None,
        }
    ]
