"""Retail analytics for a chain of coffee shops, built on Spark DataFrames.

The package turns five raw till tables (customers, products, stores, order
headers and order lines) into a star schema, two reporting marts and the
reports on top of them, and it loads, validates and merges delivered CSV
files into the raw tables in batch or as a stream.

Layout:

* ``functions``  column expressions (keys, money, dates, hashing, CSV text)
* ``sources``    raw table schemas and readers, CSV landing parser, table store
* ``operators``  reusable DataFrame operators (lookups, ranking, sampling,
  merging, data-quality checks)
* ``plans``      the models and reports
* ``streaming``  Structured Streaming ingest and the live sales board
* ``jobs``       one ``(spark, folder)`` entry per query over a table folder
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
