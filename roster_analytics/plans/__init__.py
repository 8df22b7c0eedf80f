"""Spark job definitions.

Each module contains DataFrame transformations and the jobs that apply them to a directory of
stored tables. Every job takes `(spark, data_dir)`. Jobs that write also take `output_dir`; if it is
omitted, their tables persist only for the lifetime of the Spark application.
"""
