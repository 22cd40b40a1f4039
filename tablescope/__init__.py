"""tablescope: profile tables and train classifiers on them with Spark.

Every public function takes and returns Spark DataFrames (or fitted
``pyspark.ml`` pipelines); nothing collects rows to the driver beyond small,
size-checked summaries such as bin counts, class lists or correlation cells.

Subpackages
-----------
``functions``  column expressions shared by the operators (missing-value test,
               half-up percentages, keyed pseudo-random draws, type names).
``sources``    CSV files, Parquet tables, uploaded CSV text and saved models.
``operators``  profiling, statistics, sampling, synthetic labels, metrics and
               model training, each a plain function over DataFrames.
``plans``      the named jobs over the lending tables, each ``(spark, data_dir)``.
``streaming``  the same jobs kept up to date by Structured Streaming.
"""

__version__ = "0.1.0"
