"""Predefined queries over a dataset directory. Each is a function of ``(spark, data_dir)``.

A query that runs a job writes to a new directory under ``spark.checkpoint.dir`` and returns the
job's output. Dates and times are optional arguments, with defaults defined in ``inputs``.
"""
