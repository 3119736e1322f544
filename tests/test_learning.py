"""Model accuracy on the holdout period, and behaviour with minimal or edge-case data."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.building import create_df, values
from tests.comparing import connect_duckdb
from wardhouse.learning import jobs, segments, stays
from wardhouse.model import DIM_DOCTOR, DIM_PATIENT, FACT_ADMISSION
from wardhouse.operators.rows import update_where
from wardhouse.sources.store import read_tables


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, sample_data) -> str:
    return str(sample_data / request.param)


def test_length_of_stay_model_beats_median_baseline(spark, data_dir):
    predictions = (
        jobs.predict_length_of_stay(spark, data_dir)
        .toPandas()
        .query("actual_days >= 0")
    )
    with connect_duckdb(data_dir) as conn:
        training_rows = conn.table("fact_admission").filter(
            "admission_date_key < 20240301 AND length_of_stay_days >= 0"
        )
        median = training_rows.median("length_of_stay_days").fetchall()[0][0]
    model_mae, baseline_mae = (
        (predictions.actual_days - estimate).abs().mean()
        for estimate in (predictions.predicted_days, median)
    )
    assert model_mae <= 0.85 * baseline_mae


def test_most_cost_predictions_are_within_tolerance(spark, data_dir):
    predictions = jobs.expected_treatment_cost(spark, data_dir).toPandas()
    ratio = predictions.expected_cost / predictions.treatment_cost.astype(float)
    assert ratio.between(0.65, 1.35).mean() >= 0.5
    assert (predictions.flagged == ~ratio.between(1 / 3, 3)).all()


def test_readmission_model_meets_auc_threshold(spark, sample_data):
    predictions = jobs.predict_readmission(spark, str(sample_data / "sf0.1")).toPandas()
    num_readmitted = predictions.readmitted.sum()
    auc = (
        predictions.risk.rank()[predictions.readmitted].mean()
        - (num_readmitted + 1) / 2
    ) / (len(predictions) - num_readmitted)
    assert auc >= 0.6 and predictions.risk.between(0, 1).all()


def test_daily_admissions_forecast_is_within_tolerance(spark, sample_data):
    forecast = jobs.forecast_daily_admissions(
        spark, str(sample_data / "sf0.1")
    ).toPandas()
    daily_totals = forecast.groupby("forecast_date")[
        ["actual_admissions", "forecast_admissions"]
    ].sum()
    assert (
        daily_totals.actual_admissions - daily_totals.forecast_admissions
    ).abs().sum() <= 0.18 * daily_totals.actual_admissions.sum()


def test_segments_explain_most_of_the_variance(spark, data_dir):
    patients = jobs.patient_segments(spark, data_dir).toPandas()
    cost = patients.total_cost.astype(float).clip(0)
    features = patients[["age"]].assign(
        stays=np.log1p(patients.stays), cost=np.log1p(cost)
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(patients.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.45 * (scaled**2).sum().sum()
    assert set(patients.segment) == {0, 1, 2, 3, 4}


@pytest.mark.parametrize(
    "model, outcome, prediction",
    [
        (stays.length_of_stay, "length_of_stay_days", "predicted_days"),
        (stays.treatment_cost, "treatment_cost", "expected_cost"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, model, outcome, prediction
):
    admissions_df, *dimensions = read_tables(
        spark, awkward_dir, FACT_ADMISSION, DIM_PATIENT, DIM_DOCTOR
    )
    modified_df = update_where(
        admissions_df,
        expr(f"admission_date_key >= 20240301 AND {outcome} > 0"),
        {outcome: lit(77)},
    )
    before, after = (
        dict(
            values(
                model(df, *dimensions, jobs.TRAINING_CUTOFF),
                "admission_key",
                prediction,
            )
        )
        for df in (admissions_df, modified_df)
    )
    assert before == pytest.approx(after) and all(
        0 <= value < np.inf for value in before.values()
    )


@pytest.mark.parametrize(
    "training_lengths, predicted", [([], None), ([-1], None), ([4, 4], 4.0)]
)
def test_length_of_stay_with_minimal_training_data(spark, training_lengths, predicted):
    training_rows = [
        {"admission_date_key": 20240101, "length_of_stay_days": length}
        for length in training_lengths
    ]
    admissions_df = create_df(
        spark,
        FACT_ADMISSION,
        *training_rows,
        {"admission_key": 1, "admission_date_key": 20240301},
    )
    predictions_df = stays.length_of_stay(
        admissions_df,
        create_df(spark, DIM_PATIENT),
        create_df(spark, DIM_DOCTOR),
        date(2024, 3, 1),
    )
    assert values(predictions_df) == [(1, None, predicted)]


def test_identical_profiles_share_a_segment_with_constant_features(spark):
    rows = [
        (patient_id, age, 1, Decimal(-5))
        for patient_id, age in zip("abc", (30, 30, 80))
    ]
    profiles_df = create_df(
        spark, "patient_id string, age int, stays long, total_cost decimal(20,2)", *rows
    )
    assert values(segments.with_segments(profiles_df, 5), "patient_id", "segment") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]
