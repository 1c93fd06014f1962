"""Tessera: tabular analysis, statistics, text and time-series work, and model
selection as Spark DataFrame functions and Spark ML stages.

The package is organised by layer:

* ``tessera.sources``   -- declared table schemas, file readers and writers.
* ``tessera.functions`` -- column expressions (text, dates, numbers, p-values).
* ``tessera.operators`` -- DataFrame-to-DataFrame operators (reshaping, joins,
  summaries, windows, categorical and text analysis, profiling, statistics,
  time series, features, models, resampling, tuning, metrics).
* ``tessera.plans``     -- complete analysis jobs over the project's tables.
* ``tessera.streaming`` -- Structured Streaming jobs.
"""

__version__ = "0.1.0"
