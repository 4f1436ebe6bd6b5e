"""barsight: daily market-bar analytics on Spark.

The package loads symbol listings and vendor price fetches, keeps a stored bar
history current, selects tickers with a long and recent history, relates each
ticker to a benchmark index, builds rolling features, fits per-ticker trend
lines and tree ensembles, and backtests up/down signals.  Every step is a
DataFrame plan that processes all tickers at once.

Layout:

- ``sources``: table readers, listing/vendor/profile ingest and the table sinks.
- ``functions``: column expressions shared by many plans.
- ``operators``: DataFrame-to-DataFrame building blocks (universe, labels,
  rolling windows, splits, history maintenance).
- ``models``: the per-group tree ensemble used inside ``applyInPandas``.
- ``plans``: analyses and jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: the continuous versions of the history and status loads.
"""

__version__ = "0.1.0"
