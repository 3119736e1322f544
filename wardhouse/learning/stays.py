"""Per-stay models for length of stay, expected treatment cost and readmission risk.

All three are L2-regularised linear models over hashed features. Feature hashing needs no vocabulary,
so model size is fixed regardless of code cardinality, and null or unseen values contribute nothing.
Stays with identical features are aggregated into one weighted example before fitting, so each
optimizer iteration scans the distinct feature combinations rather than every stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    unix_date,
)

from wardhouse.functions.conditions import any_of
from wardhouse.functions.dates import date_key_to_date
from wardhouse.operators.joins import lookup_join, star_join
from wardhouse.periods import Period, to_date_key
from wardhouse.reports.patients import READMISSION_DAYS, deduplicate_stays
from wardhouse.reports.star import get_doctor_departments
from wardhouse.runtime import checkpoint

# Flag a bill that is above or below the expected cost by more than this factor.
COST_FLAG_RATIO = 3

_ADMISSION_FEATURES = (
    "admission_type",
    "diagnosis_code",
    "department",
    "age_decade",
    "gender",
)
_ADMISSION_COLUMNS = (
    "patient_key",
    "doctor_key",
    "admission_date_key",
    "admission_type",
    "diagnosis_code",
)

_NUM_HASHED_FEATURES = 1 << 15
_MAX_ITERATIONS = 50

# Regularisation strength as a pseudo-count of zero-effect stays. Shrinks the coefficients of rare codes.
_PRIOR_ADMISSIONS = 3.0


def length_of_stay(
    stays: DataFrame, patients: DataFrame, doctors: DataFrame, cutoff: date
) -> DataFrame:
    """Train on stays admitted before ``cutoff`` and predict length of stay for the rest from admission features."""
    nights = col("length_of_stay_days")
    admission_date_key = col("admission_date_key")
    features_df = checkpoint(
        _with_dimension_features(
            stays.select("admission_key", nights, *_ADMISSION_COLUMNS),
            patients,
            doctors,
        )
    )
    train_df = features_df.where(admission_date_key < to_date_key(cutoff))
    scoring_df = features_df.where(admission_date_key >= to_date_key(cutoff))
    return _predict_with_regressor(
        train_df.where(nights >= 0), log1p(nights), scoring_df, _ADMISSION_FEATURES
    ).select(
        "admission_key",
        nights.alias("actual_days"),
        F.round(expm1("prediction"), 2).alias("predicted_days"),
    )


def treatment_cost(
    stays: DataFrame, patients: DataFrame, doctors: DataFrame, cutoff: date
) -> DataFrame:
    """Train on billed stays admitted before ``cutoff``, predict the cost of the rest and flag outliers."""
    nights = col("length_of_stay_days")
    cost = col("treatment_cost")
    admission_date_key = col("admission_date_key")
    billed_df = stays.where((cost > 0) & (nights >= 0)).select(
        "admission_key", nights, cost, *_ADMISSION_COLUMNS
    )
    features_df = checkpoint(
        _with_dimension_features(billed_df, patients, doctors)
    ).withColumns(_length_of_stay_features(nights))
    train_df = features_df.where(admission_date_key < to_date_key(cutoff))
    scoring_df = features_df.where(admission_date_key >= to_date_key(cutoff))
    expected_cost = F.round(exp("prediction"), 2)
    is_outlier = any_of(
        [cost > expected_cost * COST_FLAG_RATIO, cost < expected_cost / COST_FLAG_RATIO]
    )
    return _predict_with_regressor(
        train_df,
        log(cost),
        scoring_df,
        [*_ADMISSION_FEATURES, *_length_of_stay_features(nights)],
    ).select(
        "admission_key",
        cost,
        expected_cost.alias("expected_cost"),
        is_outlier.alias("flagged"),
    )


def score_readmission_risk(
    stays: DataFrame, patients: DataFrame, doctors: DataFrame, scoring_period: Period
) -> DataFrame:
    """Return the 30-day readmission risk and the observed outcome for each discharge in ``scoring_period``.

    To avoid label leakage, training uses only discharges whose 30-day outcome was known before the period starts.
    """
    deduplicated_df = deduplicate_stays(
        stays, "discharge_date_key", *_ADMISSION_COLUMNS
    )
    features_df = _with_dimension_features(
        deduplicated_df, patients, doctors, keys_like=stays
    ).withColumns(
        {
            "admitted": unix_date(date_key_to_date("admission_date_key")),
            "day": unix_date(date_key_to_date("discharge_date_key")),
        }
    )
    features_df = checkpoint(
        features_df.where("patient_id IS NOT NULL AND admitted IS NOT NULL")
    )
    length_features = _length_of_stay_features(col("day") - col("admitted"))
    discharges_df = lookup_join(
        features_df.where("day >= admitted"),
        _admission_history(features_df),
        ["patient_id", "day"],
    )
    discharges_df = checkpoint(discharges_df).withColumns(length_features)

    train_end_date = scoring_period.first - timedelta(days=READMISSION_DAYS + 1)
    train_df = discharges_df.where(
        col("discharge_date_key") <= to_date_key(train_end_date)
    )
    scoring_df = discharges_df.where(scoring_period.holds_key("discharge_date_key"))
    feature_cols = [
        *_ADMISSION_FEATURES,
        *length_features,
        "stays_in_month",
        "stays_in_year",
    ]
    risk = F.round("prediction", 4).alias("risk")
    return _predict_with_classifier(
        train_df, col("readmitted"), scoring_df, feature_cols
    ).select("admission_key", "readmitted", risk)


def _with_dimension_features(
    stays: DataFrame,
    patients: DataFrame,
    doctors: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    dimensions = {
        "patient_key": patients.select(
            "patient_key", "patient_id", "date_of_birth", "gender"
        ),
        "doctor_key": get_doctor_departments(doctors),
    }
    age_decade = expr(
        "string((admission_date_key div 10000 - year(date_of_birth)) div 10)"
    )
    features_df = star_join(stays, dimensions, keys_like=keys_like).withColumn(
        "age_decade", age_decade
    )
    return features_df.drop("patient_key", "doctor_key", "date_of_birth")


def _length_of_stay_features(nights: Column) -> dict[str, Column]:
    """Return log length of stay, plus a categorical feature for short stays, where a linear fit is worst."""
    return {
        "log_nights": log1p(nights),
        "first_nights": least(nights, lit(4)).cast("string"),
    }


def _admission_history(stays: DataFrame) -> DataFrame:
    """Return log-scaled rolling admission counts and the readmission label per patient and event date."""
    events_df = stays.select(
        "patient_id", posexplode(array("admitted", "day")).alias("nth", "day")
    )
    daily_counts_df = (
        events_df.where("day IS NOT NULL")
        .groupBy("patient_id", "day")
        .agg(expr("count_if(nth = 0) AS stays"))
    )

    def count_admissions(start_offset: int, end_offset: int) -> Column:
        return F.sum("stays").over(
            Window.partitionBy("patient_id")
            .orderBy("day")
            .rangeBetween(start_offset, end_offset)
        )

    return daily_counts_df.select(
        "patient_id",
        "day",
        log1p(count_admissions(-30, 0)).alias("stays_in_month"),
        log1p(count_admissions(-365, 0)).alias("stays_in_year"),
        any_of([count_admissions(1, READMISSION_DAYS) > 0]).alias("readmitted"),
    )


def _predict_with_regressor(
    train_df: DataFrame,
    label: Column,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Add a ``prediction`` of ``label``, clipped to the training label range. Null if there are no training rows."""
    examples_df = checkpoint(
        train_df.groupBy(*feature_cols).agg(
            avg(label).alias("label"), count("*").alias("count")
        )
    )
    stay_count, min_label, max_label = examples_df.agg(
        F.sum("count"), F.min("label"), F.max("label")
    ).collect()[0]
    if min_label == max_label:
        return scoring_df.withColumn("prediction", lit(min_label).cast("double"))
    predictions_df = _fit_and_predict(
        LinearRegression(solver="l-bfgs"),
        examples_df,
        stay_count,
        scoring_df,
        feature_cols,
    )
    return predictions_df.withColumn(
        "prediction", least(greatest("prediction", lit(min_label)), lit(max_label))
    )


def _predict_with_classifier(
    train_df: DataFrame,
    label: Column,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Add a ``prediction`` with the probability that ``label`` is true. Null if there are no training rows."""
    examples_df = checkpoint(
        train_df.groupBy(*feature_cols, label.cast("double").alias("label")).count()
    )
    stay_count, min_label, max_label = examples_df.agg(
        F.sum("count"), F.min("label"), F.max("label")
    ).collect()[0]
    if min_label == max_label:
        return scoring_df.withColumn("prediction", lit(min_label).cast("double"))
    predictions_df = _fit_and_predict(
        LogisticRegression(), examples_df, stay_count, scoring_df, feature_cols
    )
    return predictions_df.withColumn(
        "prediction", vector_to_array(col("probability"))[1]
    )


def _fit_and_predict(
    estimator: LinearRegression | LogisticRegression,
    examples_df: DataFrame,
    stay_count: int,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    estimator.setWeightCol("count").setMaxIter(_MAX_ITERATIONS)
    estimator.setRegParam(_PRIOR_ADMISSIONS / stay_count).setStandardization(False)
    return estimator.fit(hasher.transform(examples_df)).transform(
        hasher.transform(scoring_df)
    )
