"""basketlens: customer and churn analytics for an online shop's purchase export, on Spark.

The package turns the raw purchase export into a typed purchase table, profiles it,
derives one feature row per customer (ending in a lifetime-value score) and compares
churn predictors under cross-validation.  Every step is a DataFrame transformation or
a Spark ML fit, so the same code runs on a laptop and on a large cluster.

Layout:

* ``sources``    -- schemas, readers, ingest/quarantine, merges of later deliveries, result tables
* ``functions``  -- column expressions (calendar parts, timestamp validation, text normalisation)
* ``operators``  -- DataFrame -> DataFrame building blocks (features, profiles, splits, models, metrics)
* ``plans``      -- the named jobs, each a function of ``(spark, data_dir)``
* ``streaming``  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
