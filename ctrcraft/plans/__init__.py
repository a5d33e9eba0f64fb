"""End-to-end jobs and the queries built from them.

Every ``*_query(spark, tables_dir)`` reads the daily tables under ``tables_dir``
and returns a DataFrame; jobs that store results write under a workspace in the
session's shared checkpoint folder.
"""
