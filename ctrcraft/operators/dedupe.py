"""Exact-copy collapsing and key-conflict quarantine.

The daily tables deliver some rows twice and, for a few keys, two differing
rows. Jobs count exact copies once and set aside every key that has two or
more distinct rows on a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def single_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key whose rows are all identical; keys with differing rows are dropped.

    A key has a single distinct row exactly when the smallest and the largest of its
    rows (compared as structs, NULL-safe) are equal. Both are algebraic aggregates, so
    the work is one shuffle on ``keys`` with map-side partial aggregation: a key holding
    a large share of the rows collapses before the shuffle instead of landing whole in
    one task. The output is hash-partitioned on ``keys``, which later per-key steps reuse.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    row = F.struct(*[F.col(c) for c in others])
    agg = df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        *keys, *[F.col("_lo")[c].alias(c) for c in others]
    )


def row_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``rows`` = number of distinct rows, ``copies`` = number of rows counting repeats.

    Two aggregations with map-side combining: exact copies first, then keys.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_n").cast("bigint").alias("copies")
    )


def conflicting_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with at least two distinct rows, with ``rows`` and ``copies``."""
    return row_versions(df, keys).where(F.col("rows") >= 2)


def key_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``rows`` (distinct rows), ``copies`` (rows counting repeats) and ``_row``.

    ``_row`` is the key's row as a struct of the other columns (its only distinct row
    when ``rows`` is 1). Jobs that need both the kept rows and the quarantine report
    derive them from this one table (two aggregations, each combining map-side) instead
    of de-duplicating and reporting separately.
    """
    others = [c for c in df.columns if c not in keys]
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_n").cast("bigint").alias("copies"),
        F.min(F.struct(*[F.col(c) for c in others])).alias("_row"),
    )


def kept_rows(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of keys with a single distinct row, from :func:`key_versions`."""
    return versions.where(F.col("rows") == 1).select(*keys, "_row.*")


def conflicts_of(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with two or more distinct rows, with ``rows`` and ``copies``."""
    return versions.where(F.col("rows") >= 2).select(*keys, "rows", "copies")
