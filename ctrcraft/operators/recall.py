"""Ranked recall lists: user -> style tags, style tag -> cards, card -> items.

User and tag recall first de-duplicate per (dt, key), which hash-partitions the
rows on that key. Each list is then exploded into one row per entry, and the
per-key windows and aggregations that normalise, intersect and rank the entries
reuse that partitioning, so the whole chain has a single shuffle. Card -> item
recall is a join of membership with item ranks followed by a per-card top-k,
which Spark plans as a partial (map-side) group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrcraft.functions.text import decimal_or_null, integer_or_null, round4, stripped, weighted_entries
from ctrcraft.operators.dedupe import single_rows

SIDES = (("clicks", "style_clicks"), ("atimes", "style_atimes"))


# ---------------------------------------------------------------- user -> tags

def valid_signal_entries(cell, side: str) -> Column:
    """Usable entries of one side's list as ``array<struct<position, name, tag, value>>``.

    Dropped: entries containing '-1' anywhere, without ':', with a value that is not a
    decimal number, or whose name has no '_'; on the time side also entries whose value
    text is exactly '0' ('0.0' stays, as do zero clicks). The tag is the text after the
    last '_' of the name.
    """
    def usable(p):
        ok = (~p["entry"].contains("-1")) & p["value"].isNotNull() & p["name"].contains("_")
        if side == "atimes":
            ok = ok & (p["vtext"] != "0")
        return ok

    return F.transform(
        F.filter(weighted_entries(cell), usable),
        lambda p: F.struct(
            p["position"].alias("position"),
            p["name"].alias("name"),
            F.substring_index(p["name"], "_", -1).alias("tag"),
            p["value"].alias("value"),
        ),
    )


def profile_rows(profile: DataFrame) -> DataFrame:
    """Distinct profile rows; a (dt, uid) with differing rows is set aside."""
    return single_rows(profile, ["dt", "uid"])


# A whole entry ``name:value`` whose name has a '_' and whose value is a decimal number.
SIGNAL_ENTRY = r"(?:^|,)([^,:]*_[^,:]*):([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)(?=,|$)"


def ordered_signal_entries(cell, side: str) -> Column:
    """Usable entries of one side's list in cell order, by one regex pass per cell.

    Same entries as :func:`valid_signal_entries`, but ``position`` is the order among the
    usable entries (1, 2, ...), which is all that ranking needs.
    """
    c = F.coalesce(cell if isinstance(cell, Column) else F.col(cell), F.lit(""))
    pairs = F.zip_with(
        F.regexp_extract_all(c, F.lit(SIGNAL_ENTRY), F.lit(1)),
        F.regexp_extract_all(c, F.lit(SIGNAL_ENTRY), F.lit(2)),
        lambda n, v: F.struct(n.alias("name"), v.alias("vtext")),
    )

    def usable(p):
        ok = ~F.concat(p["name"], F.lit(":"), p["vtext"]).contains("-1")
        return ok & (p["vtext"] != "0") if side == "atimes" else ok

    return F.transform(
        F.filter(pairs, usable),
        lambda p, i: F.struct(
            (i + 1).alias("position"), p["name"].alias("name"),
            F.substring_index(p["name"], "_", -1).alias("tag"), p["vtext"].cast("double").alias("value"),
        ),
    )


def signal_rows(rows: DataFrame, exact_positions: bool = True) -> DataFrame:
    """(dt, uid, side, position, name, tag, value): usable style entries, one row each.

    ``rows`` come from :func:`profile_rows` and are hash-partitioned on (dt, uid); the
    explode keeps that partitioning, so every later per-user step runs without a shuffle.
    With ``exact_positions=False`` positions only keep the cell order (cheaper parsing).
    """
    parse = valid_signal_entries if exact_positions else ordered_signal_entries
    sides = F.array(*[F.struct(F.lit(side).alias("side"), parse(F.col(c), side).alias("e")) for side, c in SIDES])
    return rows.select("dt", "uid", F.explode(sides).alias("_s")).select(
        "dt", "uid", F.col("_s.side").alias("side"), F.explode("_s.e").alias("_e")
    ).select(
        "dt", "uid", "side", F.col("_e.position").cast("int").alias("position"),
        F.col("_e.name").alias("name"), F.col("_e.tag").alias("tag"), F.col("_e.value").alias("value"),
    )


def normalized_signals(signals: DataFrame) -> DataFrame:
    """(dt, uid, side, tag, norm): value / the side's largest value (0 when that is 0).

    The maximum covers every kept entry, repeats included; then, for a tag listed more
    than once on a side, the entry with the highest position wins.
    """
    side = Window.partitionBy("dt", "uid", "side")
    last = Window.partitionBy("dt", "uid", "side", "tag").orderBy(F.col("position").desc())
    m = F.max("value").over(side)
    return (
        signals.withColumn("_m", m)
        .withColumn("_n", F.row_number().over(last))
        .where(F.col("_n") == 1)
        .select("dt", "uid", "side", "tag", F.when(F.col("_m") == 0, F.lit(0.0)).otherwise(F.col("value") / F.col("_m")).alias("norm"))
    )


def affinity(norms: DataFrame) -> DataFrame:
    """(dt, uid, tag, s): clicks norm + time norm for each tag present on both sides."""
    c = F.max(F.when(F.col("side") == "clicks", F.col("norm"))).alias("_c")
    a = F.max(F.when(F.col("side") == "atimes", F.col("norm"))).alias("_a")
    g = norms.groupBy("dt", "uid", "tag").agg(c, a)
    return g.where(F.col("_c").isNotNull() & F.col("_a").isNotNull()).select("dt", "uid", "tag", (F.col("_c") + F.col("_a")).alias("s"))


def top_tags(aff: DataFrame, n: int = 3, prefix: str = "style") -> DataFrame:
    """(dt, uid, rank, tag, score): the n best tags per user and day.

    Order: s descending, then tag ascending (binary text). score = s / the best s,
    rounded half-up to 4 decimals, or 1 for every tag when the best s is 0.
    """
    order = Window.partitionBy("dt", "uid").orderBy(F.col("s").desc(), F.col("tag").asc())
    ranked = aff.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    best = F.max("s").over(Window.partitionBy("dt", "uid"))
    return ranked.withColumn("_best", best).select(
        "dt", "uid", "rank", F.concat(F.lit(prefix + "_"), F.col("tag")).alias("tag"),
        F.when(F.col("_best") == 0, F.lit(1.0)).otherwise(round4(F.col("s") / F.col("_best"))).alias("score"),
    )


def user_top_tags(profile: DataFrame, n: int = 3, prefix: str = "style") -> DataFrame:
    """(dt, uid, rank, tag, score) for every distinct, conflict-free profile row."""
    return top_tags(affinity(normalized_signals(signal_rows(profile_rows(profile), exact_positions=False))), n, prefix)


# ---------------------------------------------------------------- tag -> cards

def candidate_rows(candidates: DataFrame) -> DataFrame:
    """Distinct tag candidate rows; a (dt, style) with differing rows is set aside."""
    return single_rows(candidates, ["dt", "style"])


# A whole entry ``cid:value`` with a non-empty cid and a decimal value.
CANDIDATE_ENTRY = r"(?:^|,)([^,:]+):([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)(?=,|$)"


def candidate_entries(rows: DataFrame) -> DataFrame:
    """(dt, style, position, cid, value): usable candidate entries, one row each.

    Usable entries have a ':', a non-empty cid and a decimal value >= 0; they are found
    by one regex pass per list, and ``position`` is their order in the list.
    """
    cell = F.coalesce(F.col("cid_score"), F.lit(""))
    pairs = F.zip_with(
        F.regexp_extract_all(cell, F.lit(CANDIDATE_ENTRY), F.lit(1)),
        F.regexp_extract_all(cell, F.lit(CANDIDATE_ENTRY), F.lit(2)),
        lambda n, v: F.struct(n.alias("cid"), v.cast("double").alias("value")),
    )
    usable = F.filter(pairs, lambda p: p["value"] >= 0)
    return rows.select("dt", "style", F.posexplode(usable).alias("position", "_e")).select(
        "dt", "style", (F.col("position") + 1).alias("position"), F.col("_e.cid").alias("cid"), F.col("_e.value").alias("value")
    )


def top_cards(entries_: DataFrame, n: int = 10, prefix: str = "style") -> DataFrame:
    """(dt, profile, rank, cid, value, score): the n lowest values per list, ties in list order.

    m = the lowest value; score = m / value, 1 when value = m, 0 when m = 0 < value,
    rounded half-up. Repeated cards keep each entry.
    """
    order = Window.partitionBy("dt", "style").orderBy("value", "position")
    ranked = entries_.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    m = F.col("_m")
    v = F.col("value")
    return ranked.withColumn("_m", F.min("value").over(Window.partitionBy("dt", "style"))).select(
        "dt", F.concat(F.lit(prefix + "_"), F.col("style")).alias("profile"), "rank", "cid", "value",
        F.when(v == m, F.lit(1.0)).when(m == 0, F.lit(0.0)).otherwise(round4(m / v)).alias("score"),
    )


def tag_top_cards(candidates: DataFrame, n: int = 10, prefix: str = "style") -> DataFrame:
    """(dt, profile, rank, cid, value, score) for every distinct, conflict-free candidate list."""
    return top_cards(candidate_entries(candidate_rows(candidates)), n, prefix)


# ---------------------------------------------------------------- card -> items

def usable_ranks(ranks: DataFrame) -> DataFrame:
    """(dt, aid, sorting) with sorting = trimmed text as a decimal, truncated to an integer.

    Null, empty, non-numeric and negative ranks are dropped; one row per distinct triple.
    """
    text = stripped("sorting")
    num = decimal_or_null(text)
    return (
        # Whole numbers are read as such: a double would change those above 2**53.
        ranks.select("dt", "aid", num.alias("_num"), integer_or_null(text).alias("_whole"))
        .where(F.col("_num").isNotNull() & (F.col("_num") >= 0))
        .select("dt", "aid", F.coalesce("_whole", F.col("_num").try_cast("bigint")).alias("sorting"))
        .where(F.col("sorting").isNotNull())
        .distinct()
    )


def card_item_pairs(members: DataFrame, ranks: DataFrame) -> DataFrame:
    """Distinct (dt, cid, aid, sorting): membership joined with usable ranks on (dt, aid).

    Both sides are made distinct before the join, which makes the join output distinct
    without a third aggregation. Popular items skew the join key; adaptive execution
    splits skewed partitions.
    """
    m = members.select("dt", "cid", "aid").where(F.col("aid").isNotNull()).distinct()
    return m.join(usable_ranks(ranks), ["dt", "aid"], "inner").select("dt", "cid", "aid", "sorting")


def card_top_items(pairs: DataFrame, n: int = 50) -> DataFrame:
    """(dt, cid, rank, aid, sorting, score): the n best items per card.

    Order: sorting ascending, then aid ascending. The rank filter sits directly on a
    row_number window, so Spark applies a partial group limit before the shuffle and a
    hot card sends at most n rows per map task. m is the rank-1 sorting; score = m /
    sorting, 1 when equal, 0 when m = 0 < sorting, rounded half-up.
    """
    w = Window.partitionBy("dt", "cid").orderBy("sorting", "aid")
    top = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    m = F.min("sorting").over(Window.partitionBy("dt", "cid"))
    s = F.col("sorting")
    return top.withColumn("_m", m).select(
        "dt", "cid", "rank", "aid", "sorting",
        F.when(s == F.col("_m"), F.lit(1.0)).when(F.col("_m") == 0, F.lit(0.0))
        .otherwise(round4(F.col("_m") / s)).alias("score"),
    )
