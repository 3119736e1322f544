"""Checks on monetary amounts: cost outliers and abrupt revenue changes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    expr,
    floor,
    lag,
    lit,
    nullif,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from wardhouse.functions.conditions import any_of
from wardhouse.functions.dates import date_key_to_month_start
from wardhouse.functions.measures import money_sum
from wardhouse.model import MEAN_TYPE, MONEY_TYPE
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.quantiles import compute_exact_quantiles
from wardhouse.operators.rows import get_last_row_per_key, union_all
from wardhouse.reports.star import with_department
from wardhouse.runtime import materialize

# The quartile sketch has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 1_000

# Well above double rounding error and well below a cent, so a cost exactly on a limit is not an outlier.
_LIMIT_TOLERANCE = 1e-13


def _null_safe_code_key() -> Column:
    """Wrap the procedure code in a struct to make a null-safe join key."""
    return struct("procedure_code").alias("code")


def find_cost_outliers(
    procedures_df: DataFrame, iqr_multiplier: Decimal = Decimal("1.5")
) -> DataFrame:
    """Return procedures whose cost is more than ``iqr_multiplier`` IQRs outside their code's exact quartiles."""
    costs_df = procedures_df.where("cost IS NOT NULL")
    quartiles_df = compute_exact_quantiles(
        costs_df,
        ["procedure_code"],
        "cost",
        {"q1": Decimal("0.25"), "q3": Decimal("0.75")},
    )
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * lit(iqr_multiplier)
    # Costs are whole cents, so rounding the bounds inward to cents flags the same rows.
    bounds_df = quartiles_df.select(
        _null_safe_code_key(),
        q1.cast("double"),
        q3.cast("double"),
        ceil(q1 - margin, 2).cast(MEAN_TYPE).alias("lowest"),
        floor(q3 + margin, 2).cast(MEAN_TYPE).alias("highest"),
    )
    side = when(col("cost") < col("lowest"), "low").otherwise("high")
    return (
        lookup_join(
            costs_df.select("procedure_key", _null_safe_code_key(), "cost"),
            materialize(bounds_df, "fences"),
            "code",
            "inner",
        )
        .where("cost NOT BETWEEN lowest AND highest")
        .select(
            "procedure_key",
            "code.procedure_code",
            "cost",
            "q1",
            "q3",
            side.alias("side"),
        )
    )


def estimate_cost_quartiles(procedures_df: DataFrame) -> DataFrame:
    """Estimate cost quartiles per procedure code with a mergeable sketch, in one pass without shuffling the costs."""
    sketches_df = (
        procedures_df.where("cost IS NOT NULL")
        .groupBy("procedure_code")
        .agg(
            F.count("*").alias("cost_count"),
            percentile_approx("cost", [0.25, 0.5, 0.75], _SKETCH_ACCURACY).alias(
                "quartiles"
            ),
        )
    )
    quartiles = (
        col("quartiles")[index].alias(name)
        for index, name in enumerate(("q1", "median", "q3"))
    )
    return sketches_df.select("procedure_code", "cost_count", *quartiles)


def compute_trimmed_baseline(
    procedures_df: DataFrame, max_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each code's baseline cost by iterative sigma clipping at ``max_stddevs`` from the mean.

    The facts are scanned once and aggregated to a count per code and cost. The retained costs always
    form a range, so each iteration passes only one row per code to the next. A code whose minimum and
    maximum cost are both within the limit has converged and is excluded from later iterations.
    """
    counts_df = (
        procedures_df.where("cost IS NOT NULL")
        .groupBy("procedure_code", "cost")
        .count()
    )
    counts_df = materialize(
        counts_df.select(
            _null_safe_code_key(), expr("bigint(cost * 100)").alias("cents"), "count"
        ),
        "costs",
    )

    def is_outlier(cents_column: str) -> Column:
        distance = F.abs((col(cents_column) - col("centre")) - col("offset"))
        return any_of(
            [distance > col("deviation") * (max_stddevs * (1 + _LIMIT_TOLERANCE))]
        )

    iteration_dfs = [materialize(_compute_moments(counts_df), "moments")]
    while len(iteration_dfs) <= max_iterations:
        unconverged_df = iteration_dfs[-1].where(
            is_outlier("least") | is_outlier("greatest")
        )
        if unconverged_df.isEmpty():
            break
        remaining_df = lookup_join(counts_df, unconverged_df, "code", "inner").where(
            "cents BETWEEN least AND greatest"
        )
        iteration_dfs.append(
            materialize(
                _compute_moments(remaining_df.where(~is_outlier("cents"))), "moments"
            )
        )

    history_df = union_all(
        df.withColumn("rounds", lit(iteration))
        for iteration, df in enumerate(iteration_dfs)
    )
    final_df = get_last_row_per_key(
        history_df,
        ["code"],
        ["rounds", *iteration_dfs[0].drop("code").columns],
        costs=F.max("kept"),
    )
    return final_df.select(
        "code.procedure_code",
        "kept",
        (col("costs") - col("kept")).alias("removed"),
        "rounds",
        ((col("centre") + col("offset")) / 100).alias("mean_cost"),
        (col("deviation") / 100).alias("stddev_cost"),
        (col("least") * lit(Decimal("0.01"))).cast(MONEY_TYPE).alias("min_cost"),
        (col("greatest") * lit(Decimal("0.01"))).cast(MONEY_TYPE).alias("max_cost"),
    )


def _compute_moments(counts_df: DataFrame) -> DataFrame:
    """Compute each code's range, sample standard deviation and mean (integer ``centre`` plus ``offset``), in cents.

    Sums stay exact integers until they are centred, which avoids catastrophic cancellation in floating point.
    """
    cents = col("cents").cast("decimal(10,0)")
    count = col("count")
    sums_df = counts_df.groupBy("code").agg(
        F.sum(count).alias("kept"),
        F.min("cents").alias("least"),
        F.max("cents").alias("greatest"),
        F.sum(cents * count).alias("total"),
        F.sum(cents * cents * count).alias("squares"),
    )
    sample_size = col("kept")
    total = col("total")
    integer_mean = expr("total div kept")
    remainder = total % sample_size
    offset = remainder.cast("double") / sample_size
    sum_squared_deviations = (col("squares") - (total + remainder) * integer_mean).cast(
        "double"
    ) - offset * remainder
    stddev = sqrt(try_divide(sum_squared_deviations, sample_size - 1))
    return sums_df.select(
        "code",
        "kept",
        "least",
        "greatest",
        integer_mean.alias("centre"),
        offset.alias("offset"),
        stddev.alias("deviation"),
    )


def flag_revenue_changes(
    stays_df: DataFrame, doctors_df: DataFrame, threshold: Decimal = Decimal("0.5")
) -> DataFrame:
    """Return monthly revenue per department, flagging relative month-over-month changes beyond ``threshold``."""
    dated_stays_df = stays_df.where("admission_date_key IS NOT NULL").select(
        "doctor_key", "admission_date_key", "treatment_cost"
    )
    monthly_df = (
        with_department(dated_stays_df, doctors_df, "inner")
        .groupBy(
            "department",
            date_key_to_month_start("admission_date_key").alias("metric_month"),
        )
        .agg(money_sum("treatment_cost").alias("revenue"))
    )
    department_window = Window.partitionBy("department").orderBy("metric_month")
    is_consecutive = lag("metric_month").over(department_window) == add_months(
        "metric_month", -1
    )
    comparison_df = monthly_df.withColumn(
        "previous_revenue", when(is_consecutive, lag("revenue").over(department_window))
    )
    change = col("revenue") - col("previous_revenue")
    base = nullif(F.abs("previous_revenue"), lit(0))
    return comparison_df.withColumns(
        {
            "relative_change": change.cast("double") / base.cast("double"),
            "flagged": any_of([F.abs(change) > base * lit(threshold)]),
        }
    )
