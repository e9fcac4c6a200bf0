"""Order analytics for a pizza delivery business and a loyalty-club restaurant, on Spark.

The package cleans raw order feeds (placeholder NULLs, numbers with unit suffixes,
comma-separated id lists, repeated rows) and answers business questions about customer
spend, loyalty points, order volume, couriers ("runners"), ingredients, revenue and
ratings.

Layout:

* ``sources``   - declared schemas, table readers, stage storage and the ratings table.
* ``functions`` - column expressions: placeholder handling, unit stripping, id lists,
  money text, elapsed time and exact rounding.
* ``operators`` - DataFrame -> DataFrame operators, one per question or cleaning step.
* ``plans``     - jobs of ``(spark, data_dir)`` that read the raw tables and run operators.
* ``streaming`` - Structured Streaming versions of the jobs that keep results current.
"""

__version__ = "0.1.0"
