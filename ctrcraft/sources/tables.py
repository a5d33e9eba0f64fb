"""Reading daily tables.

Every table but the allow-list carries a string day column ``dt``. Readers
return lazy DataFrames; filters on ``dt`` and column selections are pushed to
the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (a ``<name>.parquet`` file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The whole table ``name``."""
    return spark.read.parquet(table_path(tables_dir, name))


def latest_day(df: DataFrame) -> str | None:
    """The most recent ``dt`` of a table: the day a daily run processes by default.

    Parquet min/max statistics answer this from file footers on large tables.
    """
    row = df.agg(F.max("dt").alias("d")).first()
    return row["d"] if row else None


def days(df: DataFrame) -> list[str]:
    """All distinct days, ascending. One row per day reaches the driver."""
    return [r["dt"] for r in df.select("dt").where(F.col("dt").isNotNull()).distinct().orderBy("dt").collect()]


def scan_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Any SQL query as an entity table (key first, then feature columns)."""
    return spark.sql(query, args) if args else spark.sql(query)
