"""As-of joins: for each day, the latest version of a key that was known before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(wanted: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """(key, day, version_dt): the latest ``dt`` of ``versions`` before each ``day`` in ``wanted``; null if there is none.

    Both sides are cut down to one row per key and day first, so a key that holds a large part
    of the rows has no more of them here than there are days. One sort over both then
    carries the last version along.
    """
    days = wanted.select(key, "day", F.lit(None).cast("string").alias("version_dt")).distinct()
    known = versions.select(key, F.col("dt").alias("day"), F.col("dt").alias("version_dt")).distinct()
    # A wanted day comes before a version of the same day, which it must not see.
    order = Window.partitionBy(key).orderBy("day", F.col("version_dt").asc_nulls_first())
    carried = F.last("version_dt", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = days.unionByName(known).withColumn("_last", carried)
    return both.where("version_dt is null").select(key, "day", F.col("_last").alias("version_dt"))
