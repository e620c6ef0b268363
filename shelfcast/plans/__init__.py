"""Built-in jobs that run on a directory of raw tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that save tables or models also take
an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
