"""Named jobs over the lake tables.

Each job takes ``(spark, data_dir, ...)``, reads the tables it needs from
``data_dir`` (``<name>.parquet``) and returns a DataFrame.  Jobs that publish
tables write below the session's shared folder (``spark.checkpoint.dir``)
and return what they published, read back.  Where a job's result can be
stated in SQL, the module holds that statement as a constant beside it; the
tests compare the job with it.
"""
