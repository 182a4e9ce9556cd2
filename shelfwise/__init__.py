"""shelfwise: a retail sales and stock warehouse built on PySpark DataFrames.

The package turns raw staging tables (sales lines, product and supplier feeds,
stock counts) into a star schema and reports on it.  Every operator is a pure
function from DataFrames to a DataFrame, so Catalyst sees the whole plan and
pushes filters and projections down to the Parquet scans.

Sub-packages:

* ``sources``   -- reading raw tables with declared schemas, landing files,
                   and the warehouse folder that jobs write to.
* ``functions`` -- column expressions (money, exact ratios, dates, masking).
* ``operators`` -- DataFrame-to-DataFrame building blocks (cleansing, fact
                   loads, Type 2 dimensions, checks, metrics, reports).
* ``plans``     -- runnable jobs: each takes ``(spark, source_dir)`` and
                   returns the job's result DataFrame.
* ``streaming`` -- Structured Streaming versions of the loads.
"""

__all__ = ["session", "schemas"]
