"""One entry per query: ``job(spark, folder)`` reads a folder of tables and returns a DataFrame.

``folder`` holds the raw tables as ``<name>.parquet`` (``shop_customers``,
``shop_products``, ``shop_stores``, ``shop_orders``, ``shop_order_details``,
``csv_landing`` and ``till_exports``).  Every job reads those tables in full and builds what
it needs from them; none keeps state between calls, so each can be run on
its own by a scheduler.  ``as_of`` defaults to the day after the recorded
history ends, which makes the results repeatable; pass another date for a
back-dated or live run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators import quality, sampling
from roastery.plans import (
    build_changes,
    buyer_summaries,
    cleaning,
    customer_reports,
    dashboards,
    deliveries,
    forecast,
    history,
    marts,
    orders,
    promotions,
    sales_reports,
    star,
    till_exports,
    warehouse,
)
from roastery.session import pinned, scratch_path
from roastery.sources.raw import RawTables, read_table
from roastery.sources.store import TableStore
from roastery.streaming import ingest

# The day after the recorded till history ends (orders run to 2024-12-31).
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return star.star_schema(RawTables.read(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_customer(RawTables.read(spark, folder).customers)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_product(RawTables.read(spark, folder).products)


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_store(RawTables.read(spark, folder).stores)


def dim_order(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_order(RawTables.read(spark, folder).orders)


def dim_date(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The calendar from the first recorded order to ``as_of``."""
    first = RawTables.read(spark, folder).orders.agg(F.min("OrderDate")).first()[0]
    return star.dim_date(spark, as_of, first or as_of)


def fact_order_details(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder)["fact_order_details"]


def product_mix(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return marts.product_mix(s["sales_lines"], s["dim_product"])


def flat_order_details(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return marts.flat_order_details(
        s["sales_lines"], s["dim_customer"], s["dim_order"], s["dim_product"], s["dim_store"]
    )


def rfm_segments(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return marts.rfm_segments(_star(spark, folder)["fact_order_details"], as_of)


def rfm_score_grid(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return marts.rfm_score_grid(rfm_segments(spark, folder, as_of))


def flat_customer_metrics(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    s = _star(spark, folder)
    return marts.flat_customer_metrics(s["fact_order_details"], s["dim_customer"], as_of)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return flat_order_details(spark, folder)


def _metrics(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return flat_customer_metrics(spark, folder, as_of)


def fact_key_tests(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fact_key_tests(fact_order_details(spark, folder))


# Sales reports

def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.daily_revenue(_sales(spark, folder))


def order_volume(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.order_volume(_sales(spark, folder))


def store_performance(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.store_performance(_sales(spark, folder))


def category_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.category_breakdown(_sales(spark, folder))


def product_mix_share(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.product_mix_share(_sales(spark, folder))


def registered_vs_anonymous(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.registered_vs_anonymous(_sales(spark, folder))


# Dashboard filter used for the repeatable run: the first half of 2024, two
# shops, takeaway orders only.
FILTER_START, FILTER_END = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
FILTER_STORES = ("Bean There", "Café Ñandú")
FILTER_ORDER_TYPES = ("Takeaway",)


def filtered_daily_revenue(
    spark: SparkSession,
    folder: str,
    start: dt.date | None = FILTER_START,
    end: dt.date | None = FILTER_END,
    stores: Sequence[str] | None = FILTER_STORES,
    order_types: Sequence[str] | None = FILTER_ORDER_TYPES,
    target: str | None = None,
) -> DataFrame:
    """With a ``target`` that holds a built warehouse, its sales mart is read, and of that only the months asked for."""
    if target:
        months = {"first": start and f"{start:%Y-%m}", "last": end and f"{end:%Y-%m}"}
        sales = TableStore(spark, target).read("flat_order_details", **months)
    else:
        sales = _sales(spark, folder)
    return sales_reports.filtered_daily_revenue(sales, start, end, stores, order_types)


def filtered_customer_report(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = DEFAULT_AS_OF,
    start: dt.date | None = FILTER_START,
    end: dt.date | None = FILTER_END,
    stores: Sequence[str] | None = FILTER_STORES,
    order_types: Sequence[str] | None = FILTER_ORDER_TYPES,
) -> DataFrame:
    """Segments of the buyers with an order that passes the dashboard filter."""
    s = _star(spark, folder)
    sales = marts.flat_order_details(
        s["sales_lines"], s["dim_customer"], s["dim_order"], s["dim_product"], s["dim_store"]
    )
    metrics = marts.flat_customer_metrics(s["fact_order_details"], s["dim_customer"], as_of)
    chosen = sales_reports.filter_sales(sales, start, end, stores, order_types)
    return customer_reports.selected_segments(customer_reports.filter_customers(metrics, chosen, s["dim_customer"]))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """What merging all deliveries changes in revenue already reported."""
    recorded = RawTables.read(spark, folder)

    def sales(raw: RawTables) -> DataFrame:
        s = star.star_schema(raw)
        return marts.flat_order_details(
            s["sales_lines"], s["dim_customer"], s["dim_order"], s["dim_product"], s["dim_store"]
        )

    # Every join of the mart reads the merged tables: stored, they are worked out once.
    merged = warehouse.merged_raw(recorded, _landing(spark, folder)).by_name()
    merged = {name: pinned(df, name) if name in deliveries.ID_COLUMNS else df for name, df in merged.items()}
    return sales_reports.revenue_restatement(sales(recorded), sales(RawTables(*merged.values())))


def order_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.order_type_mix(_sales(spark, folder))


def monthly_store_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.monthly_store_category_revenue(_sales(spark, folder))


def top_products_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.top_products_by_store(_sales(spark, folder), k=3)


def store_day_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.store_day_anomalies(_sales(spark, folder))


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.approx_order_value_percentiles(_sales(spark, folder))


def discount_cost_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.discount_cost_by_month(fact_order_details(spark, folder))


def approx_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.approx_buyers_by_month(fact_order_details(spark, folder))


def sales_by_weekday(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return sales_reports.sales_by_weekday(fact_order_details(spark, folder), star.dim_date(spark, as_of))


# Customer reports

def segment_summary(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return customer_reports.segment_summary(_metrics(spark, folder, as_of))


def ltv_by_customer_age(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return customer_reports.ltv_by_customer_age(_metrics(spark, folder, as_of))


def repeat_purchase_rate(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return customer_reports.repeat_purchase_rate(_metrics(spark, folder, as_of))


def activity_windows(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return customer_reports.activity_windows(_metrics(spark, folder, as_of))


def discount_level_breakdown(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    s = _star(spark, folder)
    metrics = marts.flat_customer_metrics(s["fact_order_details"], s["dim_customer"], as_of)
    return customer_reports.discount_level_breakdown(s["dim_customer"], metrics)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return customer_reports.cohort_retention(s["dim_customer"], s["fact_order_details"])


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return customer_reports.cohort_revenue(s["dim_customer"], s["fact_order_details"])


def first_purchase_lag(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return customer_reports.first_purchase_lag(s["dim_customer"], s["fact_order_details"])


def inter_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.inter_purchase_gaps(fact_order_details(spark, folder))


def new_vs_returning_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.new_vs_returning_by_month(fact_order_details(spark, folder))


# Segment history: migration over the second half of 2024, and every month start.
MIGRATION_FROM, MIGRATION_TO = dt.date(2024, 7, 1), dt.date(2025, 1, 1)
HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH = dt.date(2022, 2, 1), dt.date(2025, 1, 1)


def segment_migration(
    spark: SparkSession, folder: str, start: dt.date = MIGRATION_FROM, end: dt.date = MIGRATION_TO
) -> DataFrame:
    return history.segment_migration(fact_order_details(spark, folder), start, end)


def rfm_score_drift(
    spark: SparkSession, folder: str, start: dt.date = MIGRATION_FROM, end: dt.date = MIGRATION_TO
) -> DataFrame:
    return history.rfm_score_drift(fact_order_details(spark, folder), start, end)


def monthly_segment_counts(
    spark: SparkSession, folder: str, first: dt.date = HISTORY_FIRST_MONTH, last: dt.date = HISTORY_LAST_MONTH
) -> DataFrame:
    return history.monthly_segment_counts(fact_order_details(spark, folder), first, last)


# Order-level jobs on the raw tables

def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables.read(spark, folder)
    return orders.basket_size_distribution(raw.orders, raw.order_details)


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables.read(spark, folder)
    return orders.product_pair_affinity(raw.orders, raw.order_details)


def product_offers(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables.read(spark, folder)
    pairs = orders.product_pair_affinity(raw.orders, raw.order_details)
    return promotions.product_offers(raw.customers, raw.products, raw.orders, raw.order_details, pairs)


def price_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables.read(spark, folder)
    return promotions.price_change_effect(product_history(spark, folder), raw.orders, raw.order_details)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables.read(spark, folder)
    return orders.order_totals(raw.orders, raw.order_details, raw.products, raw.customers)


def as_sold_order_details(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables.read(spark, folder)
    return orders.as_sold_order_details(
        raw.orders, raw.order_details, product_history(spark, folder), history.customer_level_history(raw.customers)
    )


def till_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables.read(spark, folder)
    totals = orders.order_totals(raw.orders, raw.order_details, raw.products, raw.customers)
    return orders.till_total_mismatches(raw.orders, totals)


def period_order_rates(spark: SparkSession, folder: str) -> DataFrame:
    return orders.period_order_rates(RawTables.read(spark, folder).orders)


# The last four weeks of the recorded history, so that forecasts can be held against what came.
DEFAULT_FORECAST_CUTOFF = dt.date(2024, 12, 4)


def store_demand_forecast(spark: SparkSession, folder: str, cutoff: dt.date = DEFAULT_FORECAST_CUTOFF) -> DataFrame:
    return forecast.store_demand_forecast(RawTables.read(spark, folder).orders, cutoff)


def sequential_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return orders.sequential_order_ids(RawTables.read(spark, folder).orders)


# Data-quality audits of the raw tables

def raw_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_duplicate_ids(RawTables.read(spark, folder).by_name())


def unmatched_references(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables.read(spark, folder)
    return quality.unmatched_references(raw.customers, raw.products, raw.stores, raw.orders, raw.order_details)


def fact_key_failures_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables.read(spark, folder)
    fact = star.star_schema(raw)["fact_order_details"]
    return quality.fact_key_failures_by_cause(fact, raw.orders, raw.order_details, raw.customers)


def customer_level_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_level_history(RawTables.read(spark, folder).customers)


def discount_level_parsing(spark: SparkSession, folder: str) -> DataFrame:
    return quality.discount_level_parsing(RawTables.read(spark, folder).customers)


# Seeded draws over the raw tables

SEED = 42
# Loyalty levels and their weights for the weighted draw.
LEVEL_VALUES = ("None", "3%", "5%", "7%", "10%", "15%")
LEVEL_WEIGHTS = (0.30, 0.20, 0.18, 0.14, 0.11, 0.07)
DRAW_START, DRAW_END = dt.date(2022, 1, 1), dt.date(2024, 12, 31)
MATCH_RATE = 0.30
# Poisson order rates per day: the slow spell and every other day.
SLOW_RATE, NORMAL_RATE = 3.0, 10.0


def assign_weighted(spark: SparkSession, folder: str) -> DataFrame:
    customers = RawTables.read(spark, folder).customers.select(F.col("CustomerId").alias("customer_id"))
    drawn = sampling.assign_weighted(customers, "customer_id", LEVEL_VALUES, LEVEL_WEIGHTS, SEED, "level")
    return drawn.select("customer_id", "u", "value")


def assign_date(spark: SparkSession, folder: str) -> DataFrame:
    ids = RawTables.read(spark, folder).orders.select(F.col("OrderId").alias("order_id")).distinct()
    return sampling.assign_date(ids, "order_id", DRAW_START, DRAW_END, SEED, "date")


def sample_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables.read(spark, folder)
    ids = raw.orders.select(F.col("OrderId").alias("order_id")).distinct()
    linked = sampling.sample_foreign_key(
        ids, "order_id", raw.customers, "CustomerId", MATCH_RATE, SEED, out_col="customer_id"
    )
    return linked.select("order_id", F.col("customer_id").cast("bigint").alias("customer_id"))


def poisson_counts(spark: SparkSession, folder: str) -> DataFrame:
    days = RawTables.read(spark, folder).orders.select(F.col("OrderDate").alias("order_date")).distinct()
    slow = F.col("order_date").between(orders.SLOW_START, orders.SLOW_END)
    rate = F.when(slow, F.lit(SLOW_RATE)).otherwise(F.lit(NORMAL_RATE))
    key = F.date_format("order_date", "yyyy-MM-dd")
    drawn = sampling.poisson_counts(days, key, rate, (SLOW_RATE, NORMAL_RATE), SEED, "poisson")
    return drawn.select("order_date", "rate", "count")


def expand_rows(spark: SparkSession, folder: str) -> DataFrame:
    lines = RawTables.read(spark, folder).order_details
    expanded = sampling.expand_rows(lines, "Quantity")
    return expanded.select(
        F.col("OrderDetailId").alias("order_detail_id"), F.col("ProductId").alias("product_id"), "unit_no"
    )


# Deliveries of CSV files

def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_landing")


def _store(spark: SparkSession, folder: str, purpose: str, target: str | None = None) -> TableStore:
    """The table store at ``target``, or a fresh one in the shared checkpoint folder, seeded by ``folder``."""
    return TableStore(spark, target or scratch_path(spark, purpose), base=folder)


def ingest_csv_batches(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return deliveries.ingest_csv_batches(_landing(spark, folder), _store(spark, folder, "ingest", target))


def rejected_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.rejected_csv_lines(_landing(spark, folder))


def delivery_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.delivery_freshness(_landing(spark, folder))


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.repeated_deliveries(_landing(spark, folder))


def _upsert_job(spark: SparkSession, folder: str, table: str, target: str | None) -> DataFrame:
    """Merge all deliveries into the table as ``folder`` records it; the result replaces the one in the store."""
    store = _store(spark, folder, f"upsert-{table}", target)
    merged = deliveries.upsert(RawTables.read(spark, folder).by_name()[table], _landing(spark, folder), table)
    store.write(table, merged)
    return store.read(table)


def upsert_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _upsert_job(spark, folder, "shop_orders", target)


def upsert_customers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _upsert_job(spark, folder, "shop_customers", target)


def upsert_order_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _upsert_job(spark, folder, "shop_order_details", target)


def first_delivery(landing: DataFrame) -> int:
    """The id of the earliest delivery, by arrival time and then id."""
    row = landing.groupBy("batch_id").agg(F.min("delivered_at").alias("at")).orderBy("at", "batch_id").first()
    return int(row["batch_id"])


def load_csv_delivery(
    spark: SparkSession, folder: str, batch_id: int | None = None, target: str | None = None
) -> DataFrame:
    landing = _landing(spark, folder)
    chosen = first_delivery(landing) if batch_id is None else batch_id
    return deliveries.load_csv_delivery(landing, chosen, _store(spark, folder, "load", target))


def load_till_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return till_exports.load_till_exports(
        read_table(spark, folder, "till_exports"), _store(spark, folder, "till-exports", target)
    )


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    return till_exports.product_history(read_table(spark, folder, "till_exports"))


def stage_clean_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return cleaning.stage_clean_tables(RawTables.read(spark, folder), _store(spark, folder, "clean", target))


# Warehouse jobs.  A scheduler passes one lasting ``target``; each run then
# replaces or continues what the earlier ones stored there.

def refresh_warehouse(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    store = _store(spark, folder, "warehouse", target)
    return warehouse.refresh_warehouse(RawTables.read(spark, folder), store, as_of)


def daily_incremental_refresh(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Apply the deliveries not yet applied; a store without a build gets one from the recorded tables first."""
    recorded = RawTables.read(spark, folder)
    store = _store(spark, folder, "incremental", target)
    if not store.exists("flat_customer_metrics"):
        warehouse.refresh_warehouse(recorded, store, as_of)
    return warehouse.daily_incremental_refresh(recorded, _landing(spark, folder), store, as_of)


def compare_builds(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Build the warehouse without and with the deliveries, and store in ``target`` the rows that these alter."""
    recorded = RawTables.read(spark, folder)
    before, after = _store(spark, folder, "build-before"), _store(spark, folder, "build-after")
    warehouse.refresh_warehouse(recorded, before, as_of)
    for name, merged in warehouse.merged_raw(recorded, _landing(spark, folder)).by_name().items():
        after.write(name, merged)
    warehouse.refresh_warehouse(RawTables(*map(after.read, recorded.by_name())), after, as_of)
    return build_changes.compare_builds(before, after, _store(spark, folder, "build-changes", target))


def publish_dashboards(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Refresh all dashboard reports from the warehouse in ``target``, which is built first if there is none."""
    store = _store(spark, folder, "dashboards", target)
    if not store.exists("flat_customer_metrics"):
        warehouse.refresh_warehouse(RawTables.read(spark, folder), store, as_of)
    return dashboards.publish_dashboards(store)


def approx_buyers_by_period(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Buyers over every span of months from the summaries in ``target``; only changed months are summarised anew."""
    store = _store(spark, folder, "buyers", target)
    if not store.exists("fact_order_details"):
        warehouse.store_months(store, "fact_order_details", _star(spark, folder)["sales_lines"], widen=star.keyed_sales)
    buyer_summaries.update_summaries(store)
    return buyer_summaries.approx_buyers_by_period(store)


def export_csv(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Build the warehouse and publish it under ``target``, a new folder."""
    store = _store(spark, folder, "export")
    warehouse.refresh_warehouse(RawTables.read(spark, folder), store, as_of)
    return warehouse.export_csv(store, target or scratch_path(spark, "csv-export"))


# Streaming jobs: the landing table of ``folder`` is read as a file stream.  With
# the same ``target`` and ``progress`` folder a restarted job goes on where it stopped.

def _landing_files(folder: str) -> str:
    """The landing table as a pattern, which a file stream takes for one file as well as for a folder of files."""
    return f"{folder.rstrip('/')}/{{csv_landing.parquet}}"


def stream_ingest_landing(
    spark: SparkSession, folder: str, target: str | None = None, progress: str | None = None
) -> DataFrame:
    recorded = RawTables.read(spark, folder)
    store = _store(spark, folder, "stream-ingest", target)
    stream = ingest.landing_stream(spark, _landing_files(folder))
    query = ingest.start_ingest(stream, store, recorded, progress or scratch_path(spark, "stream-ingest-progress"))
    query.awaitTermination()
    return store.read("shop_orders")


def stream_daily_store_revenue(
    spark: SparkSession, folder: str, target: str | None = None, progress: str | None = None
) -> DataFrame:
    products = RawTables.read(spark, folder).products
    store = _store(spark, folder, "stream-board", target)
    stream = ingest.landing_stream(spark, _landing_files(folder))
    query = ingest.start_sales_board(stream, store, products, progress or scratch_path(spark, "stream-board-progress"))
    query.awaitTermination()
    return store.read(ingest.BOARD_TABLE)
