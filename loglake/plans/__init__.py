"""Named queries over a lake whose tables are stored as Parquet in one folder.

Each query is a function of ``(spark, tables_dir)`` returning a DataFrame; the
table files are ``<tables_dir>/<name>.parquet``.
"""
