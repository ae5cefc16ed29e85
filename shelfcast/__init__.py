"""Weekly demand forecasting and inventory risk on Spark.

Subpackages:

* ``sources``   – reading extracts, the stored-stage workspace.
* ``functions`` – column-expression helpers (dates, keys, rounding, bands).
* ``operators`` – DataFrame -> DataFrame transforms (cleaning, joins, panel,
  features, forecasts, risk models, rankings, profiles, models).
* ``plans``     – jobs taking ``(spark, source_dir)`` that chain the operators
  and publish tables.
* ``streaming`` – incremental versions of the demand, stock and request jobs.
"""
