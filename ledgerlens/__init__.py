"""Ledger analytics on Spark.

Ingests a mobile-money transaction log, a consumer complaint export and landed
macro-economic series; builds a validated star schema; and computes trend, fraud,
distribution, complaint and macro-correlation analyses as lazy Spark DataFrames.

Layout:

* ``sources``   -- readers, ingest steps and sinks (Parquet, CSV).
* ``functions`` -- column expressions shared by the jobs.
* ``operators`` -- generic distributed operators (gap-free numbering, exact and
  approximate quantiles, histograms, densities, correlations, quality checks).
* ``plans``     -- the domain analyses, built from the operators.
* ``streaming`` -- Structured Streaming variants of ingest and running counts.
* ``jobs``      -- one entry point per analysis taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
