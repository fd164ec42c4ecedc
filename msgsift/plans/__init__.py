"""Named queries over the standard tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output also take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
