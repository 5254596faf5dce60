"""Runnable jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that save results also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs whose intermediate tables are larger than their result clean them up
before returning. The ``*_sql`` modules contain reference SQL that the tests compare results with.
"""
