"""larder: customer, geo and click-log analytics for a meal-kit retailer, built on Spark.

The package is organised by layer:

* ``larder.sources``    -- reading the raw tables with declared schemas, and writing result tables.
* ``larder.functions``  -- column expressions with a fixed meaning (title case, rounding, distance,
  payload parsing).
* ``larder.operators``  -- reusable DataFrame-to-DataFrame operators (ranking, size-checked joins,
  grid-based nearest-neighbour search, graph algorithms, k-means).
* ``larder.plans``      -- the reports and jobs themselves, each a function of
  ``(spark, tables_dir)`` returning a DataFrame, plus the DataFrame-level functions they are built on.
* ``larder.streaming``  -- Structured Streaming versions of the click-log jobs.
"""

__version__ = "0.1.0"
