"""The daily jobs: full rebuild, incremental refresh and CSV export of the warehouse.

Tables live in a ``TableStore``: every write is a committed snapshot, so a
stopped run never leaves a half-written table and a rerun ends in the same
state.  The full rebuild stores the dimensions and prices every order line with
them; the fact and the sales mart are both made from these short lines, and the
customer mart from the stored fact.  The fact's key tests run on the stored fact and their failures are
stored too, without stopping the build.

The incremental refresh merges new deliveries into the raw tables and then
reworks only the orders they touch.  A fact line depends on its order's
header rows, its lines, its buyer's customer rows, its product and its store,
so the touched orders are: orders delivered, orders of delivered lines (the new
order, and the old one as the previous fact records it), every order of a
delivered customer and every order with a product or store that has changed
since the last build.  The applied
deliveries are recorded last, so a run stopped part-way is redone in full.  The
fact and the sales mart are stored by order month, and only months that hold a
touched order are written again: rows of its other orders are kept as stored,
those of touched orders are rebuilt from the merged raw tables.
The customer mart depends on every buyer through the quintiles and is
rebuilt from the refreshed fact, which is a per-customer aggregate and one
distributed ranking.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastery.functions.keys import surrogate_key
from roastery.operators.quality import fact_key_tests
from roastery.plans import deliveries, marts, star
from roastery.sources.raw import RAW_SCHEMAS, RawTables
from roastery.sources.store import TableStore

BUILT_TABLES = (
    "dim_customer",
    "dim_product",
    "dim_store",
    "dim_order",
    "dim_date",
    "fact_order_details",
    "flat_order_details",
    "flat_customer_metrics",
)
KEY_TESTS_TABLE = "fact_key_tests"
APPLIED_LOG = "applied_deliveries"
APPLIED_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])


MONTH = "order_month"


def month_of(day: Column | str) -> Column:
    """The part of the fact and the sales mart that a row of that order date belongs to."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("unknown"))


def store_months(
    store: TableStore,
    name: str,
    df: DataFrame,
    months: list[str] | None = None,
    widen: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Store a table with ``order_date`` by month: all of it, or these ``months`` only.

    ``widen`` turns ``df`` into the table's rows one by one.  It is applied once the
    rows of a month lie together, so only the short rows of ``df`` are shuffled.
    """
    by_month = df.withColumn(MONTH, month_of("order_date"))
    if widen:
        by_month = widen(by_month.hint("rebalance", MONTH)).withColumn(MONTH, month_of("order_date"))
    store.write_parts(name, by_month, MONTH, months, widen is not None)


def _row_counts(store: TableStore, names) -> DataFrame:
    spark = store.spark
    counts = None
    for name in names:
        part = store.read(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts if counts is not None else spark.createDataFrame([], "table_name string, row_count bigint")


def _store_key_tests(store: TableStore) -> None:
    store.write(KEY_TESTS_TABLE, fact_key_tests(store.read("fact_order_details")))


def refresh_warehouse(raw: RawTables, store: TableStore, as_of: dt.date) -> DataFrame:
    """Rebuild all eight tables from the raw tables and return their row counts."""
    spark = raw.orders.sparkSession
    store.write("dim_customer", star.dim_customer(raw.customers))
    store.write("dim_product", star.dim_product(raw.products))
    store.write("dim_store", star.dim_store(raw.stores))
    store.write("dim_order", star.dim_order(raw.orders))
    store.write("dim_date", star.dim_date(spark, as_of))
    customers_dim, products_dim, stores_dim, orders_dim = (
        store.read(f"dim_{name}") for name in ("customer", "product", "store", "order")
    )
    lines = star.sales_lines(raw.orders, raw.order_details, customers_dim, products_dim, stores_dim, orders_dim)
    store_months(store, "fact_order_details", lines, widen=star.keyed_sales)
    _store_key_tests(store)
    store_months(
        store,
        "flat_order_details",
        marts.placed_sales(lines, customers_dim, orders_dim, products_dim),
        widen=lambda placed: marts.named_sales(placed, products_dim, stores_dim),
    )
    fact = store.read("fact_order_details")
    store.write("flat_customer_metrics", marts.flat_customer_metrics(fact, customers_dim, as_of))
    return _row_counts(store, BUILT_TABLES)


def merged_raw(recorded: RawTables, landing: DataFrame) -> RawTables:
    """The raw tables with every delivery of ``landing`` merged in, as the upserts define."""
    merged = {}
    for table in deliveries.ID_COLUMNS:
        merged[table] = deliveries.upsert(recorded.by_name()[table], landing, table)
    return RawTables(
        customers=merged["shop_customers"],
        products=recorded.products,
        stores=recorded.stores,
        orders=merged["shop_orders"],
        order_details=merged["shop_order_details"],
    )


def daily_incremental_refresh(
    recorded: RawTables, landing: DataFrame, store: TableStore, as_of: dt.date
) -> DataFrame:
    """Apply new deliveries and bring the built tables to what a full rebuild gives.

    ``recorded`` are the raw tables as recorded before any delivery; the raw
    tables in ``store`` are always ``recorded`` with all applied deliveries
    merged, so a late delivery lands in apply order.  Built tables already in
    ``store`` are the previous build; without one this is a full rebuild.
    """
    spark = landing.sparkSession
    applied = store.read_log(APPLIED_LOG, APPLIED_SCHEMA)
    new_landing = landing.join(applied, "batch_id", "left_anti")
    new_ids = [r["batch_id"] for r in new_landing.select("batch_id").distinct().collect()]
    has_build = store.exists("flat_customer_metrics")
    if has_build:
        products_dim, stores_dim = star.dim_product(recorded.products), star.dim_store(recorded.stores)
        new_products = _changed(store.read("dim_product"), products_dim, "product_id")
        new_stores = _changed(store.read("dim_store"), stores_dim, "store_id")
        same_day = store.read("dim_date").agg(F.max("date")).first()[0] == as_of
        if not new_ids and same_day and new_products.isEmpty() and new_stores.isEmpty():
            return _row_counts(store, BUILT_TABLES)

    deliveries.ingest_csv_batches(landing, store)
    for table, merged in deliveries.merged_tables(store, recorded).items():
        store.write(table, merged)
    after = RawTables(
        customers=store.read("shop_customers", RAW_SCHEMAS["shop_customers"]),
        products=recorded.products,
        stores=recorded.stores,
        orders=store.read("shop_orders", RAW_SCHEMAS["shop_orders"]),
        order_details=store.read("shop_order_details", RAW_SCHEMAS["shop_order_details"]),
    )

    if not has_build:
        counts = refresh_warehouse(after, store, as_of)
        _record_applied(store, new_ids)
        return counts

    new = spark.createDataFrame([(int(b),) for b in new_ids], APPLIED_SCHEMA)
    latest = {
        table: deliveries.latest_per_id(
            deliveries.read_landed(store, log, deliveries.landed_schema(table)).join(new, "batch_id", "left_semi"), table
        )
        for table, log in deliveries.INGEST_LOGS.items()
    }
    touched = (
        _touched_orders(after, latest)
        .unionByName(after.order_details.join(new_products, F.col("ProductId") == F.col("product_id"), "left_semi").select("OrderId"))
        .unionByName(after.orders.join(new_stores, F.col("StoreId") == F.col("store_id"), "left_semi").select("OrderId"))
        .distinct()
    )
    # Orders as last built, in both tables: a run that stopped between them leaves
    # a line that moved to another order under its old one in the sales mart only.
    fact_columns = ["order_key", "order_detail_id", month_of("order_date").alias(MONTH)]
    sales_columns = [surrogate_key("order_id").alias("order_key"), *fact_columns[1:]]
    built = store.read("fact_order_details").select(*fact_columns).unionByName(store.read("flat_order_details").select(*sales_columns))
    delivered_lines = latest["shop_order_details"].select(F.col("OrderDetailId").alias("order_detail_id"))
    moved_from = built.join(delivered_lines, "order_detail_id", "left_semi").select("order_key")
    touched_keys = (
        touched.select(surrogate_key("OrderId").alias("order_key")).unionByName(moved_from).distinct().cache()
    )
    is_touched = surrogate_key("OrderId") == F.col("order_key")
    touched_orders = after.orders.join(touched_keys, is_touched, "left_semi")
    touched_lines = after.order_details.join(touched_keys, is_touched, "left_semi")
    months_before = built.join(touched_keys, "order_key", "left_semi").select(MONTH)
    months_now = touched_orders.select(month_of("OrderDate").alias(MONTH))
    months = sorted(r[0] for r in months_before.unionByName(months_now).distinct().collect())  # as many as the history has

    store.write("dim_customer", star.dim_customer(after.customers))
    store.write("dim_order", star.dim_order(after.orders))
    customers_dim, orders_dim = store.read("dim_customer"), store.read("dim_order")

    fresh_fact = star.fact_order_details(
        touched_orders, touched_lines, customers_dim, products_dim, stores_dim, orders_dim
    )
    previous_fact = _of_months(store, "fact_order_details", months)
    kept_fact = previous_fact.join(touched_keys, "order_key", "left_anti").select(*previous_fact.columns)
    if months:
        store_months(store, "fact_order_details", kept_fact.unionByName(fresh_fact), months)
    _store_key_tests(store)

    touched_fact = _of_months(store, "fact_order_details", months).join(touched_keys, "order_key", "left_semi")
    fresh_sales = marts.flat_order_details(
        touched_fact.select(*previous_fact.columns), customers_dim, orders_dim, products_dim, stores_dim
    )
    kept_sales = _of_months(store, "flat_order_details", months).join(
        touched_keys.select(F.col("order_key").alias("_k")),
        surrogate_key("order_id") == F.col("_k"),
        "left_anti",
    )
    if months:
        store_months(store, "flat_order_details", kept_sales.unionByName(fresh_sales), months)
    fact = store.read("fact_order_details")
    store.write("flat_customer_metrics", marts.flat_customer_metrics(fact, customers_dim, as_of))
    # These tell the next run what has been dealt with, so they come last.
    store.write("dim_product", products_dim)
    store.write("dim_store", stores_dim)
    store.write("dim_date", star.dim_date(spark, as_of))
    _record_applied(store, new_ids)
    touched_keys.unpersist()
    return _row_counts(store, BUILT_TABLES)


def _of_months(store: TableStore, name: str, months: list[str]) -> DataFrame:
    """The stored rows of these months; no file of another month between them is kept open by the date filter."""
    span = {"first": months[0], "last": months[-1]} if months else {}
    return store.read(name, **span).where(month_of("order_date").isin(months))


def _changed(stored: DataFrame, current: DataFrame, id_col: str) -> DataFrame:
    """Ids of a dimension's rows that were added, removed or changed since the stored build."""
    return stored.exceptAll(current).unionByName(current.exceptAll(stored)).select(id_col).distinct()


def _touched_orders(after: RawTables, latest: dict[str, DataFrame]) -> DataFrame:
    """Order ids whose fact lines can change: delivered orders, orders of
    delivered lines and every order of a delivered customer."""
    delivered_orders = latest["shop_orders"].select("OrderId")
    line_orders = latest["shop_order_details"].select("OrderId")
    delivered_customers = latest["shop_customers"].select("CustomerId")
    orders_of_customers = after.orders.join(delivered_customers, "CustomerId", "left_semi").select("OrderId")
    return delivered_orders.unionByName(line_orders).unionByName(orders_of_customers).distinct()


def _record_applied(store: TableStore, batch_ids) -> None:
    if not batch_ids:
        return
    spark = store.spark
    entry = f"run-{deliveries._fingerprint(batch_ids)}"
    store.append(APPLIED_LOG, entry, spark.createDataFrame([(int(b),) for b in batch_ids], APPLIED_SCHEMA))


def export_csv(store: TableStore, target: str, names=BUILT_TABLES) -> DataFrame:
    """Publish each built table as CSV with a header, one folder per table under ``target``.

    ``<target>/<table>`` holds the table's files and nothing else, so any CSV
    reader can take it.  Nothing is ever deleted here: a folder that exists
    stops the export, and each export gets a ``target`` of its own.  Fields with
    a comma, quote or line break are quoted with inner quotes doubled, NULL is
    an empty field, dates are ``yyyy-MM-dd`` and decimals keep their scale.
    Returns the rows written per table, counted while they are written.
    """
    written = []
    for name in names:
        seen = Observation()
        df = store.read(name).observe(seen, F.count(F.lit(1)).alias("rows"))
        path = f"{target.rstrip('/')}/{name}"
        (
            df.write.mode("errorifexists")
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("quoteAll", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "")
            .option("emptyValue", '""')
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
            .option("lineSep", "\n")
            .csv(path)
        )
        written.append((name, seen.get["rows"]))
    return store.spark.createDataFrame(written, "table_name string, rows_written bigint")


# Read-side NULL marker: a control character that never occurs in the data,
# so that only an unquoted empty field reads as NULL and ``""`` stays empty text.
_READ_NULL_MARKER = "\u0001"


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``export_csv`` back with the table's schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _READ_NULL_MARKER)
        .option("dateFormat", "yyyy-MM-dd")
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
