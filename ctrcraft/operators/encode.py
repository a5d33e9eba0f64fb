"""Dictionary encoding of token cells.

Each token of each feature cell is replaced by its dictionary id of the row's
day. All cells of all rows are exploded together into one token stream, joined
once to the dictionary, and regrouped per row, so a table of any width costs one
join. When the rows come from the per-key de-duplication they are already
hash-partitioned on their key, and with a broadcast dictionary the regroup needs
no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrcraft.functions.text import entries
from ctrcraft.operators.joins import broadcast_if_small


def latest_ids(dictionary: DataFrame) -> DataFrame:
    """(dt, feature, id): one id per feature and day, the largest listed; NULLs ignored."""
    return (
        dictionary.where(F.col("feature").isNotNull() & F.col("id").isNotNull())
        .groupBy("dt", "feature")
        .agg(F.max("id").alias("id"))
    )


def id_conflicts(dictionary: DataFrame) -> DataFrame:
    """(dt, feature, ids, used): features listed with two or more distinct ids on a day."""
    g = (
        dictionary.where(F.col("feature").isNotNull() & F.col("id").isNotNull())
        .groupBy("dt", "feature")
        .agg(F.array_sort(F.collect_set("id")).alias("ids"))
    )
    return g.where(F.size("ids") >= 2).select("dt", "feature", "ids", F.element_at("ids", -1).alias("used"))


def token_list(cell) -> Column:
    """Tokens of a comma-separated cell that can be encoded: non-empty and without '-1'."""
    return F.filter(entries(cell), lambda t: ~t.contains("-1"))


def encode_cells(
    rows: DataFrame,
    keys: list[str],
    cells: dict[str, Column],
    dictionary: DataFrame,
    passthrough: list[str] | None = None,
    allow: DataFrame | None = None,
) -> DataFrame:
    """Encode token lists against a per-day dictionary.

    ``rows`` has one row per ``keys`` (which include ``dt``). ``cells`` maps each output
    name to an ``array<string>`` expression of tokens in order (NULL counts as empty).
    A token becomes its id (``latest_ids``); unknown tokens, and with ``allow`` tokens
    whose id is not allowed, are dropped; order and repeats stay. Each output cell is its
    ids joined by ',' or '-1' when none remain. ``passthrough`` columns are carried over.
    """
    passthrough = passthrough or []
    names = list(cells)
    ids = latest_ids(dictionary)
    if allow is not None:
        ids = ids.join(broadcast_if_small(allow.select("id").distinct(), bound_by=allow), "id", "left_semi")
    # One row per (dt, feature) is at most one per stored dictionary row.
    ids = broadcast_if_small(ids.select("dt", F.col("feature").alias("_tok"), F.col("id").alias("_id")), bound_by=dictionary)

    def tag(i: int):
        return lambda t, p: F.struct(F.lit(i).alias("c"), p.alias("p"), t.alias("t"))

    tagged = F.flatten(
        F.array(
            *[
                F.transform(F.coalesce(expr, F.array().cast("array<string>")), tag(i))
                for i, expr in enumerate(cells.values())
            ]
        )
    )
    stream = rows.select(*keys, *passthrough, F.explode_outer(tagged).alias("_e")).select(
        *keys, *passthrough, F.col("_e.c").alias("_c"), F.col("_e.p").alias("_p"), F.col("_e.t").alias("_tok")
    )
    day_col = "dt"
    joined = stream.join(ids, [day_col, "_tok"], "left")
    grouped = joined.groupBy(*keys, *passthrough).agg(
        F.collect_list(F.when(F.col("_id").isNotNull(), F.struct("_c", "_p", "_id"))).alias("_ids")
    )

    def cell_text(i: int) -> Column:
        mine = F.transform(
            F.array_sort(F.filter("_ids", lambda x: x["_c"] == i)), lambda x: x["_id"].cast("string")
        )
        return F.when(F.size(mine) > 0, F.array_join(mine, ",")).otherwise(F.lit("-1"))

    return grouped.select(*keys, *passthrough, *[cell_text(i).alias(n) for i, n in enumerate(names)])


def drop_empty(df: DataFrame, cells: list[str]) -> DataFrame:
    """Keeps rows with at least one cell other than '-1'."""
    cond = F.lit(False)
    for c in cells:
        cond = cond | (F.col(c) != "-1")
    return df.where(cond)
