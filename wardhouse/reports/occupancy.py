"""Reports on hospital, department and room occupancy, and on shift workload.

Stays are never exploded into one row per day. Each produces an admission and a discharge event.
Events are counted per day or quarter hour, and occupancy is the running total of those counts. A window
partition therefore holds at most one row per calendar day or quarter hour, even for the busiest room.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from wardhouse.functions.bands import shift_name
from wardhouse.functions.dates import (
    date_key_to_date,
    keys_to_epoch_minutes,
    epoch_minutes_to_timestamp,
    weekday_name,
)
from wardhouse.functions.measures import count_sum, mean
from wardhouse.operators.rows import union_all
from wardhouse.periods import Period, to_date_key
from wardhouse.reports.star import with_department
from wardhouse.sources.calendars import build_date_dimension

TREND_WINDOW = timedelta(days=30)


def trend_window(clock: datetime, calendar: Period) -> Period:
    """Return the occupancy trend's date range as of ``clock``, extending to the end of the calendar."""
    return calendar.since(clock - TREND_WINDOW)


def compute_occupancy_trends(
    stays: DataFrame, period: Period, empty_day_occupancy: int = 1
) -> DataFrame:
    """Compute admissions, open stays and average length of stay by admission date for every day in ``period``.

    The existing report shows an occupancy of 1 on a day without stays. Pass ``empty_day_occupancy=0``
    for the true value.
    """
    length_of_stay = col("length_of_stay_days")
    daily_admissions = (
        stays.where(period.holds_key("admission_date_key"))
        .groupBy(col("admission_date_key").alias("date_key"))
        .agg(
            count_if(isnull("discharge_date_key")).alias("open"),
            count("*").alias("stays"),
            mean(F.sum(length_of_stay), count(length_of_stay)).alias(
                "avg_length_of_stay"
            ),
        )
    )
    return (
        build_date_dimension(stays.sparkSession, period)
        .join(daily_admissions, "date_key", "left")
        .select(
            "full_date",
            "day_name",
            coalesce("open", lit(empty_day_occupancy)).alias("current_occupancy"),
            coalesce("stays", lit(0)).alias("total_admissions"),
            "avg_length_of_stay",
        )
    )


def compute_daily_room_occupancy(stays: DataFrame, period: Period) -> DataFrame:
    """Count stays per room for each occupied day in ``period``, excluding each stay's discharge day."""
    movements = _aggregate_daily_movements(
        stays.where("room_number IS NOT NULL"), "room_number", period
    )
    occupied = _levels(movements, "room_number", period).where("occupancy > 0")
    return occupied.select(
        "room_number",
        explode("days").alias("occupancy_date"),
        col("occupancy").alias("stays"),
    )


def compute_daily_census(
    stays: DataFrame, doctors: DataFrame, period: Period
) -> DataFrame:
    """Compute admissions, discharges and midnight occupancy per department for every day in ``period``."""
    department_stays = with_department(
        stays.select("doctor_key", "admission_date_key", "discharge_date_key"), doctors
    )
    movements = _aggregate_daily_movements(department_stays, "department", period)
    # Add a zero-count row so every department's series starts on the first day of the period.
    count_cols = ("admissions", "discharges", "change")
    seed_row = struct(
        lit(period.first).alias("day"),
        *(lit(0).cast("long").alias(name) for name in count_cols),
    )
    daily_movements = (
        movements.select(
            "department", inline(array(struct("day", *count_cols), seed_row))
        )
        .groupBy("department", "day")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    forward_filled = _levels(daily_movements, "department", period).select(
        "*", explode("days").alias("census_date")
    )
    is_movement_day = col("census_date") == col("day")
    return forward_filled.select(
        "department",
        "census_date",
        when(is_movement_day, col("admissions")).otherwise(0).alias("admissions"),
        when(is_movement_day, col("discharges")).otherwise(0).alias("discharges"),
        "occupancy",
    )


def _aggregate_daily_movements(
    stays: DataFrame, group_col: str, period: Period
) -> DataFrame:
    """Aggregate admissions, discharges and the net ``change`` per group and day.

    Movements before ``period`` are included in the net change on its first day. Stays with a
    discharge date before their admission date are excluded.
    """
    valid_stays = stays.where(
        "admission_date_key <= coalesce(discharge_date_key, admission_date_key)"
    )
    events = valid_stays.select(
        group_col,
        _explode_occupancy_events(col("admission_date_key"), col("discharge_date_key")),
    )
    delta = col("step")
    in_range = col("at") >= to_date_key(period.first)
    return (
        events.where("at IS NOT NULL")
        .groupBy(
            group_col, greatest(date_key_to_date("at"), lit(period.first)).alias("day")
        )
        .agg(
            count_if(in_range & (delta > 0)).alias("admissions"),
            count_if(in_range & (delta < 0)).alias("discharges"),
            F.sum(delta).alias("change"),
        )
    )


def _levels(movements: DataFrame, group_col: str, period: Period) -> DataFrame:
    """Add the running ``occupancy`` after each day's movements and ``days``, the array of dates it applies to."""
    window = Window.partitionBy(group_col).orderBy("day")
    end_date = coalesce(date_sub(lead("day").over(window), 1), lit(period.last))
    return movements.where(col("day") <= period.last).withColumns(
        {"occupancy": F.sum("change").over(window), "days": sequence("day", end_date)}
    )


def _explode_occupancy_events(arrival: Column, departure: Column) -> Column:
    return inline(
        array(
            struct(arrival.alias("at"), lit(1).alias("step")),
            struct(departure.alias("at"), lit(-1).alias("step")),
        )
    )


def compute_peak_room_occupancy(stays: DataFrame) -> DataFrame:
    """Compute each room's peak occupancy and when it was first reached. Missing time keys default to midnight."""
    arrival, departure = (
        keys_to_epoch_minutes(
            f"{event_type}_date_key", coalesce(f"{event_type}_time_key", lit(0))
        )
        for event_type in ("admission", "discharge")
    )
    intervals = stays.select(
        "room_number", arrival.alias("arrival"), departure.alias("departure")
    )
    intervals = intervals.where(
        "room_number IS NOT NULL AND coalesce(departure > arrival, arrival IS NOT NULL)"
    )
    movements = (
        intervals.select(
            "room_number", _explode_occupancy_events(col("arrival"), col("departure"))
        )
        .where("at IS NOT NULL")
        .groupBy("room_number", "at")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("arrivals"))
    )
    running_occupancy = movements.withColumn(
        "present", F.sum("change").over(Window.partitionBy("room_number").orderBy("at"))
    )
    return running_occupancy.groupBy("room_number").agg(
        F.sum("arrivals").alias("stays"),
        F.max("present").alias("peak_stays"),
        epoch_minutes_to_timestamp(min_by("at", struct(-col("present"), "at"))).alias(
            "first_peak_at"
        ),
    )


def summarize_admission_patterns(
    stays: DataFrame, dim_date: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Summarize admissions by quarter, weekend flag and time of day, using the date and time dimensions."""
    slot_totals = stays.groupBy(
        col("admission_date_key").alias("date_key"),
        col("admission_time_key").alias("time_key"),
    ).agg(
        count("*").alias("stays"),
        count_if(col("admission_type") == "Emergency").alias("emergencies"),
        F.sum("length_of_stay_days").alias("nights"),
        count("length_of_stay_days").alias("measured"),
    )
    return (
        slot_totals.join(dim_date, "date_key")
        .join(dim_time, "time_key")
        .groupBy("year", "quarter", "is_weekend", "hour_description")
        .agg(
            F.sum("stays").alias("total_admissions"),
            F.sum("emergencies").alias("emergency_admissions"),
            mean(F.sum("nights"), F.sum("measured")).alias("avg_length_of_stay"),
        )
    )


def compute_shift_workload(
    stays: DataFrame, procedures: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Aggregate admissions, discharges, procedures and procedure minutes per department, weekday and shift."""

    def build_event(event_type: str) -> Column:
        return struct(
            lit(event_type).alias("kind"),
            col(f"{event_type}_date_key").alias("date_key"),
            col(f"{event_type}_time_key").alias("time_key"),
        )

    events = union_all(
        [
            stays.select(
                "doctor_key",
                inline(array(build_event("admission"), build_event("discharge"))),
            ),
            procedures.select(
                col("performing_doctor_key").alias("doctor_key"),
                inline(array(build_event("procedure"))),
                "duration_minutes",
            ),
        ]
    )
    measures = {
        f"{event_type}s": count_if(col("kind") == event_type)
        for event_type in ("admission", "discharge", "procedure")
    }
    measures["procedure_minutes"] = count_sum(greatest("duration_minutes", lit(0)))
    # Group by the same weekday in the first week of 1970, so names are formatted only for the few aggregated rows.
    weekday = date_from_unix_date(pmod(unix_date(date_key_to_date("date_key")), lit(7)))
    return (
        with_department(
            events.where("date_key IS NOT NULL AND time_key IS NOT NULL"), doctors
        )
        .groupBy(
            "department",
            weekday.alias("weekday"),
            shift_name(expr("time_key div 100")).alias("shift"),
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            "department", weekday_name("weekday").alias("day_name"), "shift", *measures
        )
    )
