"""Predefined Spark jobs.

Every public function in these modules takes a SparkSession and the directory containing the input
tables, and returns a DataFrame. Jobs that write output use a new directory under
``spark.checkpoint.dir``.
"""
