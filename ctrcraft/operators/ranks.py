"""Distributed running totals and the exact and approximate quantile cuts built on them.

A running total ordered over a whole group (all values of a column on a day, all
test scores of a model) is usually written as one window over the group, which
puts the group in a single task. Here the order is cut into blocks first: block
boundaries are approximate quantiles of a numeric key that never decreases along
the order, so blocks are contiguous and of similar size. Each block is summed
locally by a window over (group, block); block offsets come from a window over
the small table of block totals. The result is exact, whatever the blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrcraft.operators.joins import broadcast_if_small
from ctrcraft.sources.workspace import ensure_checkpoint_dir, materialize, stored

# Rows of the largest group that one block, and so one task, orders on average.
ROWS_PER_BLOCK = 250_000
# Relative rank error of percentile_approx is 1 / accuracy.
BOUND_ACCURACY = 10_000


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    block_key: Column,
    amounts: list[str],
    rows_per_block: int = ROWS_PER_BLOCK,
    checkpoint_input: bool = True,
) -> DataFrame:
    """Adds ``<amount>_upto``: the sum of ``amount`` over the rows up to and including each row.

    Rows are ordered within each group by ``order_cols``, which must make the order
    total. ``block_key`` is a numeric column that never decreases along that order.
    Groups are cut into blocks as described above, as many as give the largest group
    ``rows_per_block`` rows in each.
    The input and the small table of block bounds (one row per group) are checkpointed
    to the shared folder, so every later use, and any recomputation after a lost
    executor, sees the same rows and the same block of each row.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = group_cols or ["_one"]
    keyed = df.withColumn("_bk", block_key.cast("double"))
    if not group_cols:
        keyed = keyed.withColumn("_one", F.lit(1))
    # The input is read more than once (size check, bounds, block totals, local sums):
    # materialise it once in the shared folder instead of recomputing its lineage.
    if checkpoint_input:
        keyed = materialize(keyed)
    largest = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("m")).first()["m"] or 0
    blocks = max(2, math.ceil(largest / rows_per_block))
    fractions = [i / blocks for i in range(1, blocks)]
    bounds = (
        keyed.groupBy(*keys)
        .agg(F.percentile_approx("_bk", fractions, max(BOUND_ACCURACY, 10 * blocks)).alias("_bounds"))
        .checkpoint(eager=True)
    )
    blocked = keyed.join(broadcast_if_small(bounds, 100_000), keys, "inner")
    if not group_cols:
        blocked = blocked.drop("_one")
    blocked = blocked.withColumn(
        "_blk", F.size(F.filter("_bounds", lambda b: b < F.col("_bk")))
    ).drop("_bounds")

    totals = blocked.groupBy(*group_cols, "_blk").agg(*[F.sum(a).alias(f"_bt_{a}") for a in amounts])
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_blk",
        *[F.coalesce(F.sum(f"_bt_{a}").over(before), F.lit(0)).alias(f"_off_{a}") for a in amounts],
    )

    local = Window.partitionBy(*group_cols, "_blk").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed = blocked.select("*", *[F.sum(a).over(local).alias(f"_loc_{a}") for a in amounts])
    out = summed.join(offsets, [*group_cols, "_blk"], "inner")
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{a}") + F.col(f"_loc_{a}")).alias(f"{a}_upto") for a in amounts],
    )


def numbered_in_order(df: DataFrame, column: str, name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... without gaps in ascending order of ``column``, whose values are distinct.

    Rows are dealt out by ranges and sorted in each. A range starts where those before it
    end, so only one number per range is gathered.
    """
    ranges = df.repartitionByRange(column).sortWithinPartitions(column)
    # The id holds the range's number above its lower 33 bits, and the row's place below.
    rows = stored(ranges.withColumn("_at", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(starts), "_range").select(*df.columns, place.alias(name))


def exact_cut_positions(values: DataFrame, group_cols: list[str], k: int = 5) -> DataFrame:
    """Exact equal-frequency cuts, one row per (group, j) with ``cut``, before merging.

    Cut j (j = 1..k-1) is the value at 1-based position ceil(j*n/k) of the group's n
    values sorted ascending. Values are first counted per distinct value (map-side
    combined), then their running counts come from :func:`running_totals`.
    """
    vals = values.where(F.col("value").isNotNull())
    counted = materialize(vals.groupBy(*group_cols, "value").agg(F.count(F.lit(1)).alias("n")))
    cum = running_totals(counted, group_cols, ["value"], F.col("value"), ["n"], checkpoint_input=False)
    sizes = counted.groupBy(*group_cols).agg(F.sum("n").alias("_total"))
    targets = sizes.select(
        *group_cols, F.explode(F.sequence(F.lit(1), F.lit(k - 1))).alias("j"), "_total"
    ).select(*group_cols, "j", F.floor((F.col("j") * F.col("_total") + (k - 1)) / k).cast("bigint").alias("_t"))
    # A few targets for each group: broadcast, so that no group is gathered for the join.
    hit = cum.join(broadcast_if_small(targets, 100_000), group_cols, "inner").where(
        (F.col("n_upto") - F.col("n") < F.col("_t")) & (F.col("_t") <= F.col("n_upto"))
    )
    return hit.select(*group_cols, F.col("j").cast("int").alias("j"), F.col("value").alias("cut"))


def exact_cuts(values: DataFrame, group_cols: list[str], k: int = 5) -> DataFrame:
    """Exact equal-frequency cut points per group: (group..., cuts array<double>).

    Over a group's n values sorted ascending, cut j (j = 1..k-1) is the value at 1-based
    position ceil(j*n/k); equal cuts merge. ``values`` has the group columns and a double
    column ``value`` (NULLs ignored).
    """
    pos = exact_cut_positions(values, group_cols, k)
    return pos.groupBy(*group_cols).agg(F.array_sort(F.collect_set("cut")).alias("cuts"))


def approx_cuts(values: DataFrame, group_cols: list[str], k: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Approximate equal-frequency cuts: one row per (group, j) with ``cut``.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across
    partitions, so memory does not grow with the data. Its rank error is at most
    n / accuracy; each cut is one of the values and cuts never decrease in j.
    """
    fractions = [j / k for j in range(1, k)]
    sk = values.where(F.col("value").isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx("value", fractions, accuracy).alias("_cuts")
    )
    return sk.select(*group_cols, F.posexplode("_cuts").alias("_p", "cut")).select(
        *group_cols, (F.col("_p") + 1).cast("int").alias("j"), "cut"
    )


def bucket_of(cuts: Column, x: Column) -> Column:
    """Number of cuts <= x (intervals closed on the left, numbered from 0); NULL for a NULL x."""
    return F.when(x.isNotNull(), F.size(F.filter(cuts, lambda c: c <= x)))
