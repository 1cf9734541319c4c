"""sirenlake: Spark-native analytics for fire-department dispatch records.

The package is a set of lazy ``DataFrame -> DataFrame`` functions built on
Spark's own operators.  The caller owns the ``SparkSession``; every year,
city list, pattern and path is an argument.

Layout
------
``schema``      the calls, blog and revenue schemas
``functions``   column expressions: date parsing, predicates, statistics
``operators``   reusable operators: ranking, positions, correlation, sketches
``sources``     CSV / JSON / Parquet input and output, quarantine of bad lines
``plans``       the analyses and end-to-end jobs, each with a (spark, tables_dir) entry
``streaming``   Structured Streaming versions of archive, counts and ingest
"""

__version__ = "0.1.0"
