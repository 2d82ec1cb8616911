"""Commerce analytics on Spark.

Cleans raw marketplace exports (customers, products, orders, order lines,
campaigns, web traffic, support tickets), publishes them as a star schema with
quarantine and orphan side tables, and answers revenue, marketing,
merchandising and customer-experience questions as DataFrame jobs.

Layout:

* ``sources``   -- declared schemas, loading of the raw exports, table sinks
* ``functions`` -- column expressions shared by every job
* ``operators`` -- reusable DataFrame operators (deduplication, spelling
  canonicalisation, distributed ranking, prior-year comparison, merge upserts)
* ``plans``     -- the star model, reports, measures and data-quality jobs
* ``streaming`` -- Structured Streaming ingestion and validation jobs
* ``jobs``      -- one function per named job, taking ``(spark, export_dir)``
"""

__version__ = "0.1.0"
