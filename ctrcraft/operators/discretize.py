"""Bucketing of numeric card counts and of weighted user lists.

A bucket is the number of cut points <= x (intervals closed on the left,
numbered from 0). A numeric column becomes the token ``<column>_<bucket>``; a
weighted list ``name:value,...`` becomes the sorted set of ``<name>_<bucket>``
tokens. Fixed cuts are literals in the projection; fitted cuts come from a cut
table with one row per day, joined on ``dt``. Either way every column is bucketed
in a single projection, with no per-column join back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrcraft.functions.text import decimal_or_null, weighted_entries
from ctrcraft.operators.joins import broadcast_if_small
from ctrcraft.operators.ranks import bucket_of, exact_cuts
from ctrcraft.sources.workspace import materialize


def _cuts_literal(cuts: list[float]) -> Column:
    return F.array(*[F.lit(float(c)) for c in cuts]).cast("array<double>")


def scalar_token(column: str, value: Column, cuts: Column) -> Column:
    """``<column>_<bucket>`` of a number, or NULL when the number is missing."""
    b = bucket_of(F.coalesce(cuts, F.array().cast("array<double>")), value)
    return F.when(value.isNotNull(), F.concat(F.lit(column + "_"), b.cast("string")))


# A whole entry ``name:value`` whose value (after the first ':') is a decimal number.
USABLE_ENTRY = r"(?:^|,)([^,:]*):([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)(?=,|$)"


def usable_list_entries(cell) -> Column:
    """Entries a list bucketing keeps, as ``array<struct<name, value>>`` in cell order.

    Kept: entries with a ':' whose value is a decimal number and which contain no '-1'.
    Names and values come from one regular-expression pass each over the cell.
    """
    c = F.coalesce(cell if isinstance(cell, Column) else F.col(cell), F.lit(""))
    names = F.regexp_extract_all(c, F.lit(USABLE_ENTRY), F.lit(1))
    values = F.regexp_extract_all(c, F.lit(USABLE_ENTRY), F.lit(2))
    pairs = F.zip_with(names, values, lambda n, v: F.struct(n.alias("name"), v.alias("vtext")))
    kept = F.filter(pairs, lambda p: ~F.concat(p["name"], F.lit(":"), p["vtext"]).contains("-1"))
    return F.transform(kept, lambda p: F.struct(p["name"].alias("name"), p["vtext"].cast("double").alias("value")))


def list_tokens(cell, cuts: Column) -> Column:
    """Sorted set of ``<name>_<bucket>`` tokens of a weighted list cell."""
    cuts = F.coalesce(cuts, F.array().cast("array<double>"))
    return F.array_sort(
        F.array_distinct(
            F.transform(
                usable_list_entries(cell),
                lambda e: F.concat(e["name"], F.lit("_"), F.size(F.filter(cuts, lambda c: c <= e["value"])).cast("string")),
            )
        )
    )


def bucket_card_counts(rows: DataFrame, cuts: dict[str, list[float]], keep: list[str]) -> DataFrame:
    """Fixed-cut bucketing of numeric text columns: ``keep`` columns, then ``<col>_bucketed``."""
    return rows.select(
        *keep,
        *[scalar_token(c, decimal_or_null(F.col(c)), _cuts_literal(cs)).alias(f"{c}_bucketed") for c, cs in cuts.items()],
    )


def bucket_user_lists(rows: DataFrame, cuts: dict[str, list[float]], keep: list[str]) -> DataFrame:
    """Fixed-cut bucketing of weighted list columns into token sets (``array<string>``)."""
    return rows.select(
        *keep,
        *[list_tokens(F.col(c), _cuts_literal(cs)).alias(f"{c}_bucketed") for c, cs in cuts.items()],
    )


def numeric_values_long(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(dt, column, value) for every present numeric value of the given text columns."""
    stacked = rows.select(
        "dt",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), decimal_or_null(F.col(c)).alias("value")) for c in columns])).alias("_v"),
    )
    return stacked.select("dt", "_v.column", "_v.value").where(F.col("value").isNotNull())


def list_values_long(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(dt, column, value) for every usable entry of the given weighted list columns, pooled over names."""
    stacked = rows.select(
        "dt",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.transform(usable_list_entries(F.col(c)), lambda e: e["value"]).alias("values")) for c in columns])
        ).alias("_v"),
    )
    return stacked.select("dt", F.col("_v.column").alias("column"), F.explode("_v.values").alias("value"))


def cut_table(values_long: DataFrame, k: int = 5) -> DataFrame:
    """Exact per-(dt, column) cuts: (dt, column, cuts array<double>).

    Fitting is a step of its own: the small result is checkpointed to the shared folder,
    so the bucketing that follows reads fixed cuts instead of refitting.
    """
    return materialize(exact_cuts(values_long, ["dt", "column"], k))


def cuts_by_day(cuts: DataFrame) -> DataFrame:
    """One row per day with ``cut_map``: column name -> cuts."""
    return cuts.groupBy("dt").agg(F.map_from_entries(F.collect_list(F.struct("column", "cuts"))).alias("cut_map"))


def _with_day_cuts(rows: DataFrame, cuts: DataFrame, day_col: str = "dt") -> DataFrame:
    per_day = cuts_by_day(cuts)
    if day_col != "dt":
        per_day = per_day.withColumnRenamed("dt", day_col)
    return rows.join(broadcast_if_small(per_day, 100_000), day_col, "left")


def quantile_card_counts(rows: DataFrame, cuts: DataFrame, columns: list[str], keep: list[str], cut_day: str = "dt") -> DataFrame:
    """Bucket numeric columns by per-day cuts (a column without cuts puts every value in bucket 0).

    ``cut_day`` names the column of ``rows`` holding the day whose cuts apply.
    """
    j = _with_day_cuts(rows, cuts, cut_day)
    return j.select(
        *keep,
        *[scalar_token(c, decimal_or_null(F.col(c)), F.col("cut_map")[c]).alias(f"{c}_bucketed") for c in columns],
    )


def quantile_user_lists(rows: DataFrame, cuts: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Bucket weighted lists by one pooled set of cuts per column and day."""
    j = _with_day_cuts(rows, cuts)
    return j.select(*keep, *[list_tokens(F.col(c), F.col("cut_map")[c]).alias(f"{c}_bucketed") for c in columns])


def explode_weighted(df: DataFrame, key: str, col: str) -> DataFrame:
    """(key, name, value): one row per entry of a weighted list; a missing or non-numeric value is NULL."""
    e = df.select(key, F.explode(weighted_entries(F.col(col))).alias("_e"))
    return e.select(key, F.col("_e.name").alias("name"), F.col("_e.value").alias("value"))


def collect_tokens(df: DataFrame, key: str, token: str) -> DataFrame:
    """(key, <token>): the distinct tokens of each key, sorted and comma-joined."""
    return df.groupBy(key).agg(F.array_join(F.array_sort(F.collect_set(token)), ",").alias(token))


def bucket_columns(df: DataFrame, spec: dict[str, tuple[str, list[float]]]) -> DataFrame:
    """Bucket many columns by fixed cuts in one projection.

    ``spec`` maps a column to (kind, cuts): kind 'number' gives the token
    ``<column>_<bucket>`` (NULL when the value is missing), kind 'list' the sorted token
    set of a weighted list. The bucketed columns are dropped and ``<column>_bucketed``
    appended in spec order; the other columns stay in front.
    """
    keep = [c for c in df.columns if c not in spec]
    out = []
    for c, (kind, cuts) in spec.items():
        lit = _cuts_literal(cuts)
        if kind == "list":
            out.append(list_tokens(F.col(c), lit).alias(f"{c}_bucketed"))
        else:
            out.append(scalar_token(c, decimal_or_null(F.col(c)), lit).alias(f"{c}_bucketed"))
    return df.select(*keep, *out)


def quantile_columns(df: DataFrame, spec: dict[str, tuple[str, int]]) -> DataFrame:
    """Bucket many columns by exact equal-frequency cuts fitted per day and column.

    ``spec`` maps a column to (kind, buckets) with kind 'number' or 'list' (a list column
    has one set of cuts pooled over its names). ``df`` has a ``dt`` column. Layout as in
    :func:`bucket_columns`.
    """
    keep = [c for c in df.columns if c not in spec]
    nums = [c for c, (kind, _) in spec.items() if kind != "list"]
    lists = [c for c, (kind, _) in spec.items() if kind == "list"]
    cut_tables = []
    for k in sorted({b for _, b in spec.values()}):
        n = [c for c in nums if spec[c][1] == k]
        ls = [c for c in lists if spec[c][1] == k]
        vals = None
        if n:
            vals = numeric_values_long(df, n)
        if ls:
            lv = list_values_long(df, ls)
            vals = lv if vals is None else vals.unionByName(lv)
        cut_tables.append(cut_table(vals, k))
    cuts = cut_tables[0]
    for t in cut_tables[1:]:
        cuts = cuts.unionByName(t)
    j = _with_day_cuts(df, cuts)
    out = []
    for c, (kind, _) in spec.items():
        if kind == "list":
            out.append(list_tokens(F.col(c), F.col("cut_map")[c]).alias(f"{c}_bucketed"))
        else:
            out.append(scalar_token(c, decimal_or_null(F.col(c)), F.col("cut_map")[c]).alias(f"{c}_bucketed"))
    return j.select(*keep, *out)
