"""Reports over the hand-built shop of ``test_edge_cases``, with rows worked out by hand."""

from __future__ import annotations

import pytest
from roastery.operators.ranking import task_number
from roastery.plans import  marts
from tests.test_edge_cases import AS_OF, built


@pytest.fixture(scope="module")
def sales(built):
    return marts.flat_order_details(
        built["fact_order_details"], built["dim_customer"], built["dim_order"], built["dim_product"], built["dim_store"]
    )


@pytest.fixture(scope="module")
def metrics(built):
    return marts.flat_customer_metrics(built["fact_order_details"], built["dim_customer"], AS_OF)


@pytest.fixture(scope="module")
def ids(built):
    return {r["customer_key"]: r["customer_id"] for r in built["dim_customer"].collect()}


def found(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


def test_part_files_sort_by_task(spark):
    names = ["part-99999-a.parquet", "part-100000-b.parquet", "part-00002-c.parquet"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r[0] for r in df.orderBy(task_number(df.name)).collect()] == [names[2], names[0], names[1]]
