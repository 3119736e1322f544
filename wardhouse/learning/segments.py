"""Patient segmentation by age, number of stays and cost."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    greatest,
    lit,
    log1p,
    max_by,
    rint,
    stddev_pop,
)

from wardhouse.functions.dates import age_in_year
from wardhouse.functions.measures import money_sum_or_zero
from wardhouse.runtime import checkpoint, run_concurrently

PLAUSIBLE_AGE_RANGE = (0, 110)

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_KMEANS_RUNS = 3

# Grid cell width in standard deviations. K-means is fitted on cells weighted by patient count.
_GRID_CELL_WIDTH = 0.1


def build_patient_profiles(
    patients_df: DataFrame, stays_df: DataFrame, as_of: date
) -> DataFrame:
    """Return age, stay count and total cost across all versions for each patient with a stay and a plausible age."""
    version_totals_df = stays_df.groupBy("patient_key").agg(
        count("*").alias("stays"), F.sum("treatment_cost").alias("cost")
    )
    return (
        patients_df.join(version_totals_df, "patient_key", "left")
        .groupBy("patient_id")
        .agg(
            age_in_year(max_by("date_of_birth", "patient_key"), as_of).alias("age"),
            F.sum("stays").alias("stays"),
            money_sum_or_zero("cost").alias("total_cost"),
        )
        .where((col("stays") > 0) & col("age").between(*PLAUSIBLE_AGE_RANGE))
    )


def with_segments(profiles_df: DataFrame, num_segments: int) -> DataFrame:
    """Add a k-means ``segment`` based on standardised age, log stays and log cost. Segments are numbered by age."""
    profiles_df = checkpoint(profiles_df)
    features = [col("age"), log1p("stays"), log1p(greatest("total_cost", lit(0)))]
    row_count, means, stddevs = profiles_df.agg(
        count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
    ).collect()[0]
    if not row_count:
        return profiles_df.withColumn("segment", lit(0))

    scaled_features = [
        (feature - mean) / (stddev or 1)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    cell = array(
        *(
            rint(feature / _GRID_CELL_WIDTH) * _GRID_CELL_WIDTH
            for feature in scaled_features
        )
    )
    cells_df = (
        profiles_df.groupBy(cell.alias("cell"))
        .count()
        .withColumn("features", array_to_vector(col("cell")))
    )
    cells_df = checkpoint(cells_df.sortWithinPartitions("cell"))
    # The block solver fails when there are fewer distinct points than segments.
    estimators = (
        KMeans(k=num_segments, seed=seed, weightCol="count", solver="row")
        for seed in range(_KMEANS_RUNS)
    )
    fit_tasks = (partial(estimator.fit, cells_df) for estimator in estimators)
    best_model = min(
        run_concurrently(profiles_df.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    labels = lit([sorted(centroids).index(centroid) for centroid in centroids])
    features_df = profiles_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    return best_model.transform(features_df).select(
        *profiles_df.columns, get(labels, col("prediction")).alias("segment")
    )
