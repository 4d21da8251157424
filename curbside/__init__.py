"""curbside: customer and sales analytics for a food-truck chain, on Spark.

Every job is a function of a Spark session and the folder that holds the
source tables (one Parquet dataset per table). Jobs return lazy DataFrames;
row-level data never leaves the cluster.

Subpackages:

* ``sources``    reading the source tables, cleaning repeats, writing tables,
                 CSV exports and the shared work folder.
* ``functions``  column expressions (calendar differences, dayparts, ages,
                 bins, safe division, rounding).
* ``operators``  reusable DataFrame operators (skew-safe order sequences,
                 profiling, quantiles, filters, repeatable sampling).
* ``ml``         Spark ML estimators and helpers (caps, power transform,
                 scaling, k-modes, AdaBoost, evaluation).
* ``plans``      the analytics jobs themselves, grouped by subject.
* ``streaming``  Structured Streaming jobs over the order feed.
"""

__all__ = ["sources", "functions", "operators", "ml", "plans", "streaming"]
