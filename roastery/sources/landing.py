"""Parse delivered CSV lines against the raw schemas, on the executors.

The landing table holds one row per line of a delivered file.  Per
(delivery, file), a line loses one trailing carriage return, empty lines are
skipped and line 1 is the header.  A data line is valid when it has the
header's field count and every field fits its column of the file's raw
table; otherwise the first failure (left to right) is its reason.  All of it
is built-in column expressions: splitting, checks and typing stay in the JVM,
and the only shuffle is joining each line to its file's header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastery.functions import csv_text
from roastery.sources.raw import CSV_FILE_TABLES, EXPORT_FILES, RAW_SCHEMAS

# Columns that may not be empty, per file.
REQUIRED_COLUMNS = {
    "Customers.csv": {"CustomerId"},
    "Orders.csv": {"OrderId", "OrderDate"},
    "OrderDetails.csv": {"OrderDetailId", "OrderId", "ProductId"},
    "Products.csv": {"ProductId", "ProductName"},
    "Stores.csv": {"StoreId", "StoreName", "City", "Address"},
}

# A file's lines meet its header in this many groups, so that one large file doesn't fall to one task.
FILE_SHARES = 64


@dataclass(frozen=True)
class FieldSpec:
    name: str
    data_type: T.DataType
    required: bool


def file_spec(file_name: str) -> list[FieldSpec]:
    schema = RAW_SCHEMAS[EXPORT_FILES[file_name]]
    required = REQUIRED_COLUMNS[file_name]
    return [FieldSpec(f.name, f.dataType, f.name in required) for f in schema.fields]


def _problem(field: Column, spec: FieldSpec) -> Column:
    """Reason the field text does not fit, or NULL; an empty field is NULL."""
    empty = field == ""
    t = spec.data_type
    if isinstance(t, (T.LongType, T.IntegerType)):
        bad = csv_text.integer_problem(field, t.simpleString())
    elif isinstance(t, T.DateType):
        bad = csv_text.date_problem(field)
    elif isinstance(t, T.DecimalType):
        bad = csv_text.amount_problem(field, t.simpleString())
    elif isinstance(t, T.BooleanType):
        bad = csv_text.boolean_problem(field)
    elif isinstance(t, T.DoubleType):
        bad = csv_text.position_problem(field)
    else:
        bad = F.lit(None).cast("string")
    missing = F.lit("missing") if spec.required else F.lit(None).cast("string")
    return F.when(empty, missing).otherwise(bad)


def _typed(field: Column, spec: FieldSpec) -> Column:
    """Typed value of a field that passed its check (NULL when empty)."""
    t = spec.data_type
    present = field != ""
    if isinstance(t, (T.LongType, T.IntegerType, T.DecimalType, T.DoubleType)):
        value = field.try_cast(t)
    elif isinstance(t, T.DateType):
        value = F.try_to_date(field, "yyyy-MM-dd")
    elif isinstance(t, T.BooleanType):
        value = F.lower(field) == "true"
    else:
        value = field
    return F.when(present, value).cast(t).alias(spec.name)


def prepare_lines(landing: DataFrame) -> DataFrame:
    """Lines without their trailing carriage return, empty ones dropped, split into fields."""
    text = csv_text.strip_carriage_return(F.col("line"))
    return (
        landing.select("batch_id", "file_name", "line_no", text.alias("line"), "delivered_at")
        .where(F.col("line") != "")
        .withColumn("fields", csv_text.split_fields(F.col("line")))
    )


def check_lines(landing: DataFrame, files: dict[str, str] = CSV_FILE_TABLES) -> DataFrame:
    """Every non-empty line with ``reason`` and ``column_name`` of its first failure.

    ``files`` names the files a delivery may hold; lines of others fail.
    Header lines are kept, flagged ``is_header``, so that a file with no data
    lines still shows up in the counts.  Valid data lines have NULL reason.
    """
    prepared = prepare_lines(landing)
    headers = prepared.where(F.col("line_no") == 1).select(
        "batch_id",
        "file_name",
        F.size("fields").alias("header_fields"),
        F.col("fields").alias("header"),
        F.explode(F.sequence(F.lit(0), F.lit(FILE_SHARES - 1))).alias("_share"),
    )
    shared = prepared.withColumn("_share", F.pmod(F.col("line_no"), F.lit(FILE_SHARES)))
    lines = shared.join(headers, ["batch_id", "file_name", "_share"], "left")
    n = F.size("fields")
    failure = None
    for file_name in files:
        specs = file_spec(file_name)
        first_bad = F.coalesce(
            *[
                F.when(
                    _problem(F.try_element_at("fields", F.lit(i + 1)), s).isNotNull(),
                    F.struct(
                        _problem(F.try_element_at("fields", F.lit(i + 1)), s).alias("reason"),
                        F.coalesce(F.try_element_at("header", F.lit(i + 1)), F.lit(s.name)).alias("column_name"),
                    ),
                )
                for i, s in enumerate(specs)
            ]
        )
        count_ok = (n == F.col("header_fields")) & (n == F.lit(len(specs)))
        per_file = F.when(
            ~count_ok | F.col("header_fields").isNull(),
            F.struct(F.lit("field_count").alias("reason"), F.lit(None).cast("string").alias("column_name")),
        ).otherwise(first_bad)
        cond = F.col("file_name") == file_name
        failure = F.when(cond, per_file) if failure is None else failure.when(cond, per_file)
    unknown = F.struct(F.lit("unknown_file").alias("reason"), F.lit(None).cast("string").alias("column_name"))
    is_header = F.col("line_no") == 1
    checked = lines.withColumn("_failure", F.when(~is_header, failure.otherwise(unknown)))
    return checked.select(
        "batch_id",
        "file_name",
        "line_no",
        is_header.alias("is_header"),
        "line",
        "delivered_at",
        "fields",
        F.col("_failure.reason").alias("reason"),
        F.col("_failure.column_name").alias("column_name"),
    )


def valid_rows(checked: DataFrame, file_name: str) -> DataFrame:
    """Valid lines of one file typed as its raw table, with their delivery and line."""
    specs = file_spec(file_name)
    ok = checked.where((F.col("file_name") == file_name) & ~F.col("is_header") & F.col("reason").isNull())
    return ok.select(
        "batch_id",
        "line_no",
        "delivered_at",
        *[_typed(F.try_element_at("fields", F.lit(i + 1)), s) for i, s in enumerate(specs)],
    )


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Invalid data lines with the first reason and column."""
    return checked.where(F.col("reason").isNotNull()).select(
        "batch_id", "file_name", "line_no", "line", "reason", "column_name"
    )


def line_counts(checked: DataFrame) -> DataFrame:
    """Data, valid and rejected lines per (delivery, file)."""
    data = ~F.col("is_header")
    return checked.groupBy("batch_id", "file_name").agg(
        F.count_if(data).cast("bigint").alias("data_lines"),
        F.count_if(data & F.col("reason").isNull()).cast("bigint").alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected_lines"),
    )
