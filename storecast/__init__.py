"""storecast: retail KPI analytics and daily sales forecasting on Spark.

The library has five layers:

* ``sources``   declared schemas, readers and writers of the raw retail tables;
* ``functions`` column expressions (calendar parts, shopping days, safe ratios, rounding);
* ``operators`` keyed DataFrame-in, DataFrame-out building blocks (versions, lookups,
  measures, series statistics, windows, folds, metrics, models, attributions);
* ``plans``     the named jobs: reports, cleaned history, features and forecasts,
  each a function of ``(spark, root)`` where ``root`` holds one Parquet file per table;
* ``streaming`` Structured Streaming jobs that keep tables current from change feeds.

Every time-series operator takes ``keys`` so that many series (stores, categories)
run side by side in one plan, partitioned by their keys.
"""

__version__ = "0.1.0"
