"""Structured Streaming over delivered CSV lines: continuous ingest and a live sales board.

Deliveries land as Parquet files of CSV lines (``csv_landing`` rows) in a
folder; a file stream picks them up as they arrive.  ``foreachBatch`` handles
each micro-batch:

1. its deliveries are validated and logged in the ``TableStore`` under the
   stream's and the micro-batch's id (a replayed micro-batch after a restart
   finds its entry already committed, so nothing is logged twice);
2. the merged raw tables (or the sales board) are recomputed from the
   recorded tables and the logged typed rows of every delivery (each delivery
   is parsed once), with the same order-independent merge as the batch
   upserts.

Because the merge keeps, per id, the row with the greatest apply order, the
result is the same for any split into micro-batches and for deliveries that
arrive late.  Progress lives in the stream's checkpoint folder, so a stopped
stream resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roastery.plans import deliveries
from roastery.sources.raw import LANDING_SCHEMA, RawTables, conform
from roastery.sources.store import TableStore

BOARD_TABLE = "daily_store_revenue"


def landing_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landing rows from Parquet files appearing in ``folder``."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _log_micro_batch(store: TableStore, batch: DataFrame, epoch_id: int) -> None:
    # A stream keeps its id as long as it keeps its progress folder.
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    deliveries.log_deliveries(conform(batch, LANDING_SCHEMA), store, f"stream-{stream}-epoch-{epoch_id:012d}")


def start_ingest(
    stream: DataFrame, store: TableStore, recorded: RawTables, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest deliveries into the raw tables of ``store`` as they arrive."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        _log_micro_batch(store, batch, epoch_id)
        for table, merged in deliveries.merged_tables(store, recorded).items():
            store.write(table, merged)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_store_revenue(landing: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and gross value per (order date, store) of the delivered orders.

    Each order takes its last applied header and each line its last applied
    version; lines of orders that never arrived are left out.
    """
    return board_from_rows(
        deliveries.delivered_rows(landing, "shop_orders"),
        deliveries.delivered_rows(landing, "shop_order_details"),
        products,
    )


def board_from_rows(order_rows: DataFrame, line_rows: DataFrame, products: DataFrame) -> DataFrame:
    """The daily store board from delivered header and line rows with their apply order."""
    headers = deliveries.latest_per_id(order_rows, "shop_orders")
    lines = deliveries.latest_per_id(line_rows, "shop_order_details")
    prices = products.select("ProductId", "Price")
    priced = lines.join(prices, "ProductId", "left")
    joined = priced.select("OrderId", "Quantity", "Price").join(
        headers.select("OrderId", F.col("OrderDate").alias("order_date"), F.col("StoreId").alias("store_id")),
        "OrderId",
        "inner",
    )
    return joined.groupBy("order_date", "store_id").agg(
        F.countDistinct("OrderId").cast("bigint").alias("orders"),
        F.sum(F.coalesce(F.col("Quantity"), F.lit(0))).cast("bigint").alias("units"),
        F.sum(F.coalesce(F.col("Quantity") * F.col("Price"), F.lit(0))).cast("decimal(38,2)").alias("gross"),
    )


def start_sales_board(
    stream: DataFrame, store: TableStore, products: DataFrame, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the daily store board in ``store`` up to date as deliveries arrive."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        _log_micro_batch(store, batch, epoch_id)
        board = board_from_rows(
            deliveries.logged_rows(store, "shop_orders"), deliveries.logged_rows(store, "shop_order_details"), products
        )
        store.write(BOARD_TABLE, board)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
