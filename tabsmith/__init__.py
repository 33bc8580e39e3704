"""tabsmith: feature engineering, price modelling and text-to-rule matching on Spark.

The package is organised by what a data team reaches for:

* ``sources``   – readers and writers with explicit schemas (Parquet tables,
  headed CSV files, spreadsheet workbooks, fitted state and models).
* ``functions`` – column expressions (dates, numeric transforms, vectors,
  seeded hashing, text tokens); they stay inside whole-stage code generation.
* ``operators`` – DataFrame operators (profiling, imputation, encoders,
  scalers, splits, joins, matching, metrics, model training).
* ``plans``     – composed jobs that read the tables and run a whole pipeline.
* ``streaming`` – the incremental rule matcher.
"""

__version__ = "0.1.0"
