"""lojastar: a Spark-native e-commerce warehouse.

Raw marketplace feeds (orders, lines, customers, products, sellers,
geolocation, payments, reviews, category names and USD/BRL rates) arrive as
text.  lojastar loads them with repeatable daily loads and backfills, types
them, builds a star schema with surrogate keys and as-of currency conversion,
keeps an incremental item fact and a type-2 status history, grades the
warehouse with data-quality checks and answers dashboard reports.

Every step is a plain function from DataFrames to a DataFrame, so Catalyst
sees one logical plan per table and Spark distributes the work.

Subpackages:

* ``sources``   -- reading raw tables, CSV scans, day-partitioned loads,
                   rate-service answers.
* ``functions`` -- Column-level helpers: surrogate keys, exact rounding,
                   currency conversion, durations, calendar attributes.
* ``operators`` -- staging, rollups, as-of rates, incremental merges,
                   type-2 snapshots and data-quality checks.
* ``plans``     -- dimensional models, reports, the quality gate and
                   whole-warehouse runs.
* ``streaming`` -- Structured Streaming feeds for order extracts and rates.
"""

__version__ = "0.1.0"
