"""spokeflow: bike-share warehouse, daily loads, log lake and trip streams on Spark.

Every transformation is a function from DataFrames to a DataFrame; only the
modules in ``sources``, ``warehouse``, ``jobs`` and ``streaming`` read or write
storage.  See README.md for the module map.
"""

DEFAULT_DAY = "2025-06-02"
