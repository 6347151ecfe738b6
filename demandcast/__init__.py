"""demandcast: demand analytics and forecasting over many time series, on Spark.

The library turns raw warehouse order lines into daily demand panels, splits
them by time, builds calendar and seasonal features, fits pooled (MLlib) and
per-series (pandas on executors) forecasting models, scores them on held-out
days and refits them to forecast future periods.

Layout:

* ``sources``   -- table readers, the order-line schema, CSV import and export.
* ``functions`` -- column expressions: text parsing, rounding, calendar terms,
  percent errors.
* ``operators`` -- DataFrame -> DataFrame building blocks: cleaning, panels,
  resampling, splits, future frames, feature stages, evaluation.
* ``models``    -- forecasting models: weekday baseline, pooled MLlib models,
  AutoML search, ensembles, per-series exponential smoothing and ARIMA.
* ``plans``     -- end-to-end jobs that read the input tables of a data folder
  and return one result DataFrame each.
* ``streaming`` -- Structured Streaming versions of the panel and quarantine.
"""

__version__ = "0.1.0"
