"""The five raw till tables: their schemas, names and a reader for a folder.

Column names keep the source's CamelCase.  Money is decimal, never float.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("CustomerId", T.LongType()),
        T.StructField("LevelOfDiscount", T.StringType()),
        T.StructField("RegistrationDate", T.DateType()),
    ]
)
PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("ProductId", T.LongType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("ProductCategory", T.StringType()),
        T.StructField("Price", T.DecimalType(10, 2)),
    ]
)
STORES_SCHEMA = T.StructType(
    [
        T.StructField("StoreId", T.LongType()),
        T.StructField("StoreName", T.StringType()),
        T.StructField("District", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Address", T.StringType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
    ]
)
ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("OrderId", T.LongType()),
        T.StructField("OrderDate", T.DateType()),
        T.StructField("OrderType", T.StringType()),
        T.StructField("CustomerId", T.LongType()),
        T.StructField("StoreId", T.LongType()),
        T.StructField("SubTotal", T.DecimalType(18, 2)),
        T.StructField("TotalAmount", T.DecimalType(18, 2)),
        T.StructField("DiscountApplied", T.BooleanType()),
        T.StructField("DiscountAmount", T.DecimalType(18, 2)),
    ]
)
ORDER_DETAILS_SCHEMA = T.StructType(
    [
        T.StructField("OrderDetailId", T.LongType()),
        T.StructField("OrderId", T.LongType()),
        T.StructField("ProductId", T.LongType()),
        T.StructField("Quantity", T.IntegerType()),
    ]
)

# Stored table name -> schema.
RAW_SCHEMAS = {
    "shop_customers": CUSTOMERS_SCHEMA,
    "shop_products": PRODUCTS_SCHEMA,
    "shop_stores": STORES_SCHEMA,
    "shop_orders": ORDERS_SCHEMA,
    "shop_order_details": ORDER_DETAILS_SCHEMA,
}

# Delivered CSV file name -> the raw table it feeds.
CSV_FILE_TABLES = {
    "Customers.csv": "shop_customers",
    "Orders.csv": "shop_orders",
    "OrderDetails.csv": "shop_order_details",
}

# The files of a full till export, in the order they load -> the raw table each replaces.
EXPORT_FILES = {
    "Customers.csv": "shop_customers",
    "Orders.csv": "shop_orders",
    "Products.csv": "shop_products",
    "OrderDetails.csv": "shop_order_details",
    "Stores.csv": "shop_stores",
}

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)
TILL_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("export_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Every table with a known schema, as stored in a folder.
TABLE_SCHEMAS = RAW_SCHEMAS | {"csv_landing": LANDING_SCHEMA, "till_exports": TILL_EXPORTS_SCHEMA}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; raw tables are read with their known schema.

    Giving the schema spares the footer-reading job that schema inference
    runs, and columns are matched by name, so extra columns are ignored.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class RawTables:
    """The five raw tables of one snapshot."""

    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    orders: DataFrame
    order_details: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(
            customers=read_table(spark, folder, "shop_customers"),
            products=read_table(spark, folder, "shop_products"),
            stores=read_table(spark, folder, "shop_stores"),
            orders=read_table(spark, folder, "shop_orders"),
            order_details=read_table(spark, folder, "shop_order_details"),
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "shop_customers": self.customers,
            "shop_products": self.products,
            "shop_stores": self.stores,
            "shop_orders": self.orders,
            "shop_order_details": self.order_details,
        }
