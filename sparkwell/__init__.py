"""sparkwell: batch data-engineering jobs on Spark DataFrames.

The library turns raw operational tables (a shop star schema, a flat store
ledger, a customer dimension fed by weekly batches, five hospital feeds and a
load audit log) into cleaned tables, data-quality reports, slowly changing
dimensions, a Bronze/Silver/Gold hospital pipeline and business reports.

Layout:

* ``sources``   -- reading raw tables, files and CSV; writing tables; file inventory and copies.
* ``functions`` -- column expressions (text cleaning, strict parsing, exact rounding, hashing, tiers).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (keep-first, profiling,
  quality rules, merges, ranks).
* ``plans``     -- the jobs of each domain, each one Catalyst plan over the raw tables.
* ``streaming`` -- Structured Streaming ingestion and continuously updated aggregates.
"""

__version__ = "0.1.0"
