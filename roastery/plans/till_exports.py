"""Full till exports: loading them into the raw tables, and the product list through time.

An export repeats everything the shop had registered and sold before its day,
as five CSV files.  Its lines are read and checked as those of a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.sources import landing as parser
from roastery.sources.raw import EXPORT_FILES, RAW_SCHEMAS, conform
from roastery.sources.store import TableStore

STATUS_TABLE = "till_export_files"


def checked_lines(exports: DataFrame) -> DataFrame:
    """The lines of exports, each export checked as one delivery."""
    lines = exports.select(
        F.col("export_id").alias("batch_id"), "file_name", "line_no", "line", F.col("export_date").alias("delivered_at")
    )
    return parser.check_lines(lines, EXPORT_FILES)


def file_status(exports: DataFrame) -> DataFrame:
    """What becomes of each of the five files of every export: ``loaded``, ``failed`` or ``skipped``.

    The first file that is missing or holds an invalid line fails, and the
    later ones of its export are skipped.
    """
    names = F.array(*[F.lit(name) for name in EXPORT_FILES])
    expected = exports.select("export_id", "export_date").distinct().select("*", F.posexplode(names).alias("place", "file_name"))
    counts = parser.line_counts(checked_lines(exports)).withColumnRenamed("batch_id", "export_id")
    files = expected.join(counts, ["export_id", "file_name"], "left")
    unsound = F.col("valid_lines").isNull() | (F.col("rejected_lines") > 0)
    stopped_at = F.min(F.when(unsound, F.col("place"))).over(Window.partitionBy("export_id"))
    status = (
        F.when(F.col("place") == F.col("stopped_at"), "failed").when(F.col("place") > F.col("stopped_at"), "skipped").otherwise("loaded")
    )
    files = files.withColumn("stopped_at", stopped_at).withColumn("status", status)
    return files.select(
        "export_id",
        "export_date",
        "file_name",
        "status",
        F.when(F.col("status") == "loaded", F.col("valid_lines")).otherwise(0).cast("bigint").alias("rows"),
        F.when(F.col("status") == "failed", F.coalesce("rejected_lines", F.lit(0))).otherwise(0).cast("bigint").alias("bad_lines"),
    )


def load_till_exports(exports: DataFrame, store: TableStore) -> DataFrame:
    """Load all exports in order of their date and id, and return the status of every file.

    Each loaded file replaces its raw table, so only the last one loaded for
    a table is written.  A table none of whose files loads stays as it is.
    """
    store.write(STATUS_TABLE, file_status(exports))
    status = store.read(STATUS_TABLE)
    newest = F.max_by("export_id", F.struct("export_date", "export_id")).alias("export_id")
    for row in status.where("status = 'loaded'").groupBy("file_name").agg(newest).collect():
        name = row["file_name"]
        lines = exports.where((F.col("export_id") == row["export_id"]) & (F.col("file_name") == name))
        table = EXPORT_FILES[name]
        store.write(table, conform(parser.valid_rows(checked_lines(lines), name), RAW_SCHEMAS[table]))
    return status.select("export_id", "file_name", "status", "rows", "bad_lines")


def product_history(exports: DataFrame) -> DataFrame:
    """Every version of a product's name, category and price, with the days on which it was listed.

    A day's list is the product file of its highest export id without an
    invalid line; the last line of a product counts.  A version ends with the
    first list that changes or lacks the product; ``valid_to`` is the date of
    that list, NULL when the version stands on the newest one.
    """
    files = exports.where(F.col("file_name") == "Products.csv")
    checked = checked_lines(files)
    sound = parser.line_counts(checked).where("rejected_lines = 0").select(F.col("batch_id").alias("export_id"))
    lists = files.select("export_id", "export_date").distinct().join(sound, "export_id")
    # One row per day that has a list, so the window over all of them stays small.
    in_turn = Window.orderBy("export_date")
    lists = lists.groupBy("export_date").agg(F.max("export_id").alias("batch_id")).select(
        "batch_id", "export_date", F.row_number().over(in_turn).alias("list_no"), F.lead("export_date").over(in_turn).alias("next_date")
    )
    described = F.struct("ProductName", "ProductCategory", "Price")
    listed = (
        parser.valid_rows(checked, "Products.csv")
        .groupBy("batch_id", "ProductId")
        .agg(F.max_by(described, "line_no").alias("product"))
        .join(lists, "batch_id")
    )
    along = Window.partitionBy("ProductId").orderBy("list_no")
    goes_on = (F.lag("list_no").over(along) == F.col("list_no") - 1) & F.lag("product").over(along).eqNullSafe(F.col("product"))
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    versions = listed.withColumn("starts", starts).withColumn("version", F.sum("starts").over(along))
    return versions.groupBy("ProductId", "version", "product").agg(
        F.min("export_date").alias("valid_from"), F.max_by("next_date", "list_no").alias("valid_to")
    ).select(
        F.col("ProductId").alias("product_id"),
        "valid_from",
        "valid_to",
        F.col("product.ProductName").alias("product_name"),
        F.col("product.ProductCategory").alias("product_category"),
        F.col("product.Price").alias("price"),
    )
