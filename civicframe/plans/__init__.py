"""Named jobs.  Each job takes ``(spark, data_dir)`` - ``data_dir`` is a folder
holding the raw tables as ``<name>.parquet`` - and returns a DataFrame.  Jobs
with side outputs (snapshots, cleaned tables, streams) write them under the
session's workspace and return what they wrote."""
