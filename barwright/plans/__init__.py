"""Batch jobs, grouped by pipeline stage.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
