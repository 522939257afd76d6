"""Named jobs. Each is a function of ``(spark, data_dir, ...)`` returning a DataFrame.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
Jobs that write output put it below the session's checkpoint root
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""
