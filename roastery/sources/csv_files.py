"""Raw CSV files: strict reading with a schema and loading a delivery folder.

A till export is five CSV files with a header row.  Reading them with a
fixed schema and ``FAILFAST`` makes a malformed value (an id written as
``12.0``, a month 13) fail the load instead of silently becoming NULL, which
would turn a registered buyer into an anonymous one.  Spark reads a single
file or a folder of part files alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastery.sources.raw import EXPORT_FILES, RAW_SCHEMAS
from roastery.sources.store import TableStore


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header, ``"`` quoting and a fixed schema; bad values raise."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_tables(
    spark: SparkSession, prefix: str, store: TableStore, manifest: dict[str, str] = EXPORT_FILES
) -> DataFrame:
    """Replace each raw table with its CSV file under ``prefix``.

    Each file is read strictly and committed as a new snapshot of its
    table; a file that fails to parse raises before its table is touched.
    Returns one row per table with the number of rows loaded.
    """
    counts = None
    for file_name, table in manifest.items():
        df = read_csv(spark, f"{prefix.rstrip('/')}/{file_name}", RAW_SCHEMAS[table])
        store.write(table, df)
        part = store.read(table).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(table).alias("table_name"), "rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts
