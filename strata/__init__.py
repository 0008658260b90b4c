"""strata: a layered (bronze / silver / gold) sales warehouse built on Spark DataFrames.

The package loads raw CRM and ERP extracts into bronze tables, cleanses them into
silver tables, checks and profiles data quality, and assembles a gold star schema
with the reports built on it. Every operator is a function over ``Column`` or
``DataFrame`` made from native Spark expressions, so Catalyst can push filters,
prune columns and fuse each step into whole-stage code generation.

Sub-packages:

* ``strata.functions`` - column expressions (parsing, decoding, standardising).
* ``strata.operators`` - DataFrame operators (latest row per key, validity intervals,
  distributed ranking, data-quality checks, market-basket pairs, clustering).
* ``strata.sources``   - table specs, readers, delivered-file parsing and table storage.
* ``strata.plans``     - the warehouse jobs: silver, gold, reports, loads and merges.
* ``strata.streaming`` - Structured Streaming versions of the delivery jobs.
"""

__version__ = "0.1.0"
