"""Validate primary key, foreign key and not-null constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    isnull,
    length,
    lit,
    posexplode,
    when,
)

from wardhouse.functions.measures import count_sum
from wardhouse.model import Table
from wardhouse.operators.rows import union_all


class ConstraintViolation(ValueError):
    """Raised when rows are rejected for violating a table constraint."""


def count_violations(
    table: Table,
    df: DataFrame,
    read_table: Callable[[Table], DataFrame],
    check_widths: bool = False,
) -> DataFrame:
    """Return one row per ``constraint_name``, with the number of violating rows in ``df`` as ``violations``.

    All constraints share one scan and one shuffle. Each row is exploded into one value per constraint, and foreign
    keys are matched against the parent tables (from ``read_table``). A null in a required column emits a sentinel
    that never matches, as does over-length text if ``check_widths`` is set. Null foreign keys pass.
    """
    constraint_exprs = {f"primary key {table.key}": col(table.key)}
    rule_ids_by_parent = defaultdict(list)
    for column, parent in table.parents.items():
        rule_ids_by_parent[parent].append(len(constraint_exprs))
        constraint_exprs[f"foreign key {column}"] = col(column)
    constraint_exprs |= {
        f"not null {column}": when(isnull(column), 0) for column in table.required
    }
    if check_widths:
        constraint_exprs |= {
            f"width of {column}": when(length(column) > max_length, 0)
            for column, max_length in table.widths.items()
        }

    parent_keys = [
        read_table(parent)
        .select(explode(lit(rule_ids)), parent.key, lit(True))
        .toDF("rule", "value", "backed")
        for parent, rule_ids in rule_ids_by_parent.items()
    ]
    exploded = df.select(
        posexplode(array(*constraint_exprs.values())).alias("rule", "value"),
        lit(False).alias("backed"),
    )
    value_counts = (
        union_all([exploded.where(col("value").isNotNull()), *parent_keys])
        .groupBy("rule", "value")
        .agg(
            count_if(~col("backed")).alias("claims"), bool_or("backed").alias("backed")
        )
    )
    violations = value_counts.where(
        when(col("rule") == 0, col("claims") > 1).otherwise(~col("backed"))
    )
    counts = (
        count_sum(when(col("rule") == rule_id, col("claims"))).alias(name)
        for rule_id, name in enumerate(constraint_exprs)
    )
    return violations.agg(*counts).unpivot(
        [], list(constraint_exprs), "constraint_name", "violations"
    )


def verify_constraints(
    table: Table,
    df: DataFrame,
    read_table: Callable[[Table], DataFrame],
    check_widths: bool = False,
) -> None:
    """Raise `ConstraintViolation` if `count_violations` finds any violations."""
    violations = (
        count_violations(table, df, read_table, check_widths)
        .where("violations > 0")
        .collect()
    )
    if violations:
        details = ", ".join(
            f"{constraint} ({count} rows)" for constraint, count in violations
        )
        raise ConstraintViolation(f"{table.name} would break {details}")
