"""Column-level checks: non-null ids, maximum lengths and column profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from wardhouse.functions.measures import count_sum
from wardhouse.functions.text import strip
from wardhouse.model import FAILED, PASSED, Feed, Table
from wardhouse.operators.constraints import ConstraintViolation
from wardhouse.operators.rows import union_all
from wardhouse.sources.store import TableStore


def count_rule_violations(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows violating the feed's not-null id rule and each max-length rule, in a single scan."""

    def build_rule_result(
        column: str, rule: str, max_length: int | None, is_violation: Column
    ) -> Column:
        return struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            lit(max_length).cast("int").alias("max_width"),
            count_if(is_violation).alias("violations"),
        )

    rule_results = [build_rule_result(feed.id, "not_null", None, isnull(feed.id))]
    for name, max_length in feed.staged.widths.items():
        rule_results.append(
            build_rule_result(name, "max_length", max_length, length(name) > max_length)
        )
    results_df = staged_df.agg(array(*rule_results).alias("outcomes")).select(
        inline("outcomes")
    )
    return results_df.withColumn(
        "check_result", when(col("violations") > 0, FAILED).otherwise(PASSED)
    )


def validate_and_append(
    store: TableStore, feed: Feed, df: DataFrame, results_df: DataFrame | None = None
) -> None:
    """Append ``df`` to the feed's staging table if all rules pass; otherwise raise without writing.

    Pass the output of `count_rule_violations` as ``results_df`` if it has already been computed.
    """
    results_df = count_rule_violations(df, feed) if results_df is None else results_df
    failed_rules = results_df.where(col("check_result") == FAILED).collect()
    if failed_rules:
        details = ", ".join(
            f"{row.rule} of {row.column_name} ({row.violations} rows)"
            for row in failed_rules
        )
        raise ConstraintViolation(f"{feed.staged.name} would break {details}")
    store.append(feed.staged, df)


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus blank count and maximum length for strings.

    All cells are counted by column and value in a single scan. A placeholder row per column, which
    affects no count, ensures every column appears in the result even if the table is empty.
    """
    cells = array(*(col(name).cast("string") for name in table.columns))
    value_counts_df = (
        df.select(posexplode(cells).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    placeholders_df = df.sparkSession.range(
        len(table.columns), numPartitions=1
    ).selectExpr("int(id) AS place")
    is_string = get(
        lit([data_type == "string" for data_type in table.types.values()]), col("place")
    )
    return (
        union_all([value_counts_df, placeholders_df])
        .groupBy("place")
        .agg(
            get(lit(table.columns), col("place")).alias("column_name"),
            count_sum("count").alias("row_count"),
            count_sum(when(isnull("value"), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            when(is_string, count_sum(when(strip("value") == "", col("count")))).alias(
                "blank_count"
            ),
            when(is_string, F.max(length("value"))).alias("max_length"),
        )
        .drop("place")
    )
