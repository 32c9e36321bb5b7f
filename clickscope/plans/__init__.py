"""Named jobs: each reads the raw tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` first; parameters have the defaults of a
scheduled run.  Jobs that must write (reports, quarantines, streams) write under
``out_dir`` or, when it is None, under the session's ``spark.checkpoint.dir``.
"""
