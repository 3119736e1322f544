"""Ingest landed CSV files with per-file headers into a feed's declared schema.

Spark's CSV reader applies one column order to all files and tolerates malformed records. Clinics
reorder, omit and add columns, and a malformed line must be quarantined with its line number, so
lines are matched to their own file's header and parsed strictly, using built-in functions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    trim,
    when,
)

from wardhouse.functions.conditions import any_of
from wardhouse.functions.dates import timestamp_literal
from wardhouse.functions.measures import money_sum
from wardhouse.functions.text import empty_to_null
from wardhouse.model import (
    ADMISSION_FILE_LINES,
    TIMESTAMP_TYPE,
    MONEY_TYPE,
    LOAD_TIMESTAMP,
    TOTAL_TYPE,
    Feed,
    Table,
)
from wardhouse.operators.joins import lookup_join
from wardhouse.runtime import (
    checkpoint,
    materialize,
    ensure_min_parallelism,
    run_concurrently,
)
from wardhouse.sources.store import Draft, TableStore

# Possessive quantifiers keep the regex engine from recursing, so lines of any length are safe.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_RECORD_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"

# The only formats accepted for non-string columns.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "date": _DATE_PATTERN,
    TIMESTAMP_TYPE: _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
    MONEY_TYPE: r"-?[0-9]{1,8}(?:\.[0-9]{1,2})?",
    "int": "-?[0-9]{1,10}",
}


def landed_table(feed: Feed) -> Table:
    """Return the feed's staging table, extended with the source line number of ingested rows."""
    return feed.staged.with_columns(line_number="bigint")


def quarantine_table(feed: Feed) -> Table:
    """Return the table that stores rejected lines and their rejection reasons."""
    return Table(
        f"{feed.name}_rejected_lines",
        {**ADMISSION_FILE_LINES.declared, "reason": "string"},
    )


def ledger_table(feed: Feed) -> Table:
    """Return the ledger table, with one row of totals per ingested file. Listed files are not ingested again."""
    return Table(
        f"{feed.name}_file_ledger",
        {
            "source_file": "string",
            "received_at": TIMESTAMP_TYPE,
            "accepted_lines": "bigint",
            "rejected_lines": "bigint",
            "amount": TOTAL_TYPE,
        },
    )


def read_lines(spark: SparkSession, path: str, received_at: datetime) -> DataFrame:
    """Read the text files under ``path`` and number the lines of each file.

    A large file is read in several splits. Lines are numbered within each split and offset by the
    line counts of the preceding splits, so no file has to be processed by a single task.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    lines = materialize(lines, "lines")
    split_stats = lines.groupBy("source_file", "split").agg(
        F.max("position").alias("last"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("split")
    )
    offsets = split_stats.select(
        "source_file", "split", (cumulative_lines - col("last")).alias("offset")
    )
    return lookup_join(lines, offsets, ["source_file", "split"]).select(
        "source_file",
        (col("position") + col("offset")).alias("line_number"),
        "line_text",
        timestamp_literal(received_at).alias("received_at"),
    )


def write_ingestion_drafts(
    staging: TableStore, lines: DataFrame, feed: Feed
) -> list[Draft]:
    """Write the staged rows, rejected lines and ledger rows for new files as unpublished drafts."""
    ledger = ledger_table(feed)
    ingested_files = staging.read_own(ledger).select("source_file")
    new_lines = lookup_join(
        ensure_min_parallelism(lines, "source_file", "line_number"),
        ingested_files,
        "source_file",
        "left_anti",
    )
    lines_with_headers = lookup_join(
        new_lines,
        _parse_headers(lines, [feed.id, *feed.attributes]),
        "source_file",
        keys_like=lines,
    )
    parsed = checkpoint(
        _parse_lines(lines_with_headers, feed).withColumn(
            "line_text", expr("if(accepted, NULL, line_text)")
        )
    )
    file_stats = parsed.groupBy("source_file").agg(
        F.max("received_at").alias("received_at"),
        count_if("accepted").alias("accepted_lines"),
        count("reason").alias("rejected_lines"),
        money_sum(when(col("accepted"), expr(feed.amount or "NULL"))).alias("amount"),
    )
    return run_concurrently(
        staging.spark,
        lambda: staging.write(landed_table(feed), parsed.where("accepted")),
        lambda: staging.write(
            quarantine_table(feed), parsed.where("reason IS NOT NULL")
        ),
        lambda: staging.write(ledger, file_stats),
    )


def ingest_lines(staging: TableStore, lines: DataFrame, feed: Feed) -> None:
    """Atomically stage the valid lines of new files and quarantine the invalid ones."""
    staging.publish(*write_ingestion_drafts(staging, lines, feed))


def detect_schema_drift(lines: DataFrame, feed: Feed) -> DataFrame:
    """Report each file's missing, extra or reordered columns relative to the feed, and its data line count."""
    expected_columns = lit([feed.id, *feed.attributes])
    file_stats = lines.groupBy("source_file").agg(
        F.max(when(col("line_number") == 1, col("line_text"))).alias("header"),
        count_if(_is_data_line()).alias("data_lines"),
    )
    header_names = transform(
        split(coalesce("header", lit("")), ","), _normalize_column_name
    )
    actual_columns = array_distinct(array_remove(header_names, ""))
    return file_stats.select(
        "source_file",
        array_join(array_except(expected_columns, actual_columns), ",").alias(
            "missing_columns"
        ),
        array_join(array_except(actual_columns, expected_columns), ",").alias(
            "extra_columns"
        ),
        (
            array_intersect(actual_columns, expected_columns)
            != array_intersect(expected_columns, actual_columns)
        ).alias("reordered"),
        "data_lines",
    )


def _parse_headers(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Return each file's header field count and the zero-based index of each declared column (-1 if absent)."""
    fields = coalesce(_split_csv_line(col("line_text")), split("line_text", ","))
    headers = lines.where("line_number = 1").select(
        "source_file",
        transform(fields, lambda field: _normalize_column_name(_unquote(field))).alias(
            "names"
        ),
    )
    column_indexes = (
        (array_position("names", name) - 1).cast("int").alias(f"place_of_{name}")
        for name in columns
    )
    return headers.select(
        "source_file", size("names").alias("header_fields"), *column_indexes
    )


def _parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse lines into the feed's typed columns, an ``accepted`` flag and a rejection ``reason``.

    Lines must already be joined with their file's header. Headers and empty lines are not
    accepted and have a null ``reason``.
    """
    columns = [feed.id, *feed.attributes]
    types = feed.staged.types
    tokenized = lines.withColumn("fields", _split_csv_line(col("line_text")))
    raw_records = tokenized.select(
        *ADMISSION_FILE_LINES.columns,
        when(isnull("header_fields"), "no_header")
        .when(isnull("fields"), "broken_quoting")
        .when(size("fields") != col("header_fields"), "wrong_field_count")
        .alias("reason"),
        *(
            empty_to_null(_unquote(get("fields", col(f"place_of_{name}")))).alias(name)
            for name in columns
        ),
    )
    typed_values = {name: _cast_field(col(name), types[name]) for name in columns}
    cast_errors = [
        when(col(name).isNotNull() & value.isNull(), f"invalid_{name}")
        for name, value in typed_values.items()
        if types[name] != "string"
    ]
    reason = when(_is_data_line(), coalesce(col("reason"), *cast_errors))
    parsed = raw_records.withColumns(
        {**typed_values, "reason": reason, LOAD_TIMESTAMP: col("received_at")}
    )
    return parsed.withColumn("accepted", _is_data_line() & isnull("reason"))


def _is_data_line() -> Column:
    return any_of([(col("line_number") > 1) & (col("line_text") != "")])


def _normalize_column_name(written: Column) -> Column:
    return lower(trim(written))


def _split_csv_line(line: Column) -> Column:
    """Split a line into fields, preserving quotes, or return null if its quoting is malformed."""
    return when(
        line.rlike(_RECORD_PATTERN),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if its format or value is invalid."""
    return (
        field
        if data_type == "string"
        else when(
            field.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), field.try_cast(data_type)
        )
    )
