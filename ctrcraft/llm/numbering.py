"""Gapless row numbers within groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one window sorts at most, on average.
ROWS_PER_BLOCK = 10_000


def numbered(df: DataFrame, group: list[str], key: list[str], name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... without gaps within each ``group``.

    A group may hold any share of the rows, so it is cut into blocks by a hash of ``key``
    (columns that tell its rows apart). Blocks are numbered on their own and start where
    the counts of the blocks before them end. ``df`` is read three times and must give
    the same rows each time. Rows that are equal in ``key`` get their numbers in any order.
    """
    blocks = math.ceil(df.count() / ROWS_PER_BLOCK) or 1
    cut = df.withColumn("_block", F.pmod(F.xxhash64(*key), F.lit(blocks)))
    sizes = cut.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)],
        F.col("_block").alias("_b"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    same = F.col("_block") == F.col("_b")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    place = F.row_number().over(Window.partitionBy(*group, "_block").orderBy(*key)) - 1
    return (
        cut.join(starts, same)
        .withColumn(name, (F.col("_start") + place).cast("long"))
        .select(*df.columns, name)
    )
