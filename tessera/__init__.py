"""tessera: analytics jobs for inventory, bike-share trips and launch records on Spark.

Every job is a function of DataFrames built from Spark SQL, DataFrame and MLlib
primitives, so that the heavy work is planned by Catalyst and runs on the
executors.  Entry points that read a folder of parquet tables take
``(spark, base_dir)`` and return a DataFrame.
"""

__version__ = "0.1.0"
