"""Chi-square feature scoring, top-k selection and the per-class capped sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrcraft.operators.ranks import running_totals
from ctrcraft.operators.samples import split_hash
from ctrcraft.sources.workspace import materialize

TOTALS_ID = -1


def label_counts(ids: DataFrame, group_cols: list[str]) -> DataFrame:
    """(group..., id, a, b): positive and negative samples with each id, and of all samples under ``TOTALS_ID``."""
    lab = F.col("label").cast("bigint")
    # Every sample also contributes one row under the id -1 (ids are non-negative), so a
    # single aggregation yields both the per-id counts and the class totals P and Q.
    marked = F.concat(F.array(F.lit(TOTALS_ID)), F.col("ids").cast("array<bigint>"))
    return (
        ids.select(*group_cols, lab.alias("label"), F.explode(marked).alias("id"))
        .groupBy(*group_cols, "id")
        .agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
    )


def chi_square(ids: DataFrame, group_cols: list[str] = ["dt"]) -> DataFrame:
    """(group..., id, a, b, statistic): Pearson chi-square of each id against the label.

    ``group_cols`` (at least one, usually ``dt``) scores each group on its own; ids must
    be non-negative. Both counts are sums with map-side combining, so a frequent id
    costs no more than a rare one.
    """
    return chi_square_of(label_counts(ids, group_cols), group_cols)


def chi_square_of(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """The statistics from :func:`label_counts`.

    P and Q count positive and negative samples of the group; a and b those containing
    the id. statistic = (P+Q)(aQ-bP)^2 / ((a+b)(P+Q-a-b)PQ) in doubles, 0 when the
    denominator is 0.
    """
    pq = counts.where(F.col("id") == TOTALS_ID).select(*group_cols, F.col("a").alias("P"), F.col("b").alias("Q"))
    ab = counts.where(F.col("id") != TOTALS_ID)
    # One row per group: adaptive execution broadcasts it from its measured size.
    j = ab.join(pq, group_cols, "inner")
    P, Q, a, b = (F.col(c).cast("double") for c in ("P", "Q", "a", "b"))
    n = P + Q
    den = (a + b) * (n - a - b) * P * Q
    diff = a * Q - b * P
    stat = F.when(den == 0, F.lit(0.0)).otherwise(n * (diff * diff) / den)
    return j.select(*group_cols, "id", F.col("a").cast("bigint").alias("a"), F.col("b").cast("bigint").alias("b"), stat.alias("statistic"))


def top_by_statistic(scores: DataFrame, k: int = 10, group_cols: list[str] = ["dt"]) -> DataFrame:
    """(group..., rank, id, statistic): the k best ids by statistic descending, then id."""
    w = Window.partitionBy(*group_cols).orderBy(F.col("statistic").desc(), F.col("id").asc())
    return (
        scores.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*group_cols, "rank", "id", "statistic")
    )


def cap_per_class(samples: DataFrame, cap: int) -> DataFrame:
    """Up to ``cap`` samples of each label, chosen by md5('42:' + sample_id), then sample_id.

    The order position of every sample within its label comes from distributed running
    counts, so a label with billions of rows is ranked by many tasks instead of one;
    the rows kept are exactly the first ``cap`` of each label. When no label exceeds the
    cap (known from one count per label), every sample is kept without ranking.
    """
    h = split_hash(F.col("sample_id"))
    keyed = materialize(samples.select("sample_id", "label", h.alias("_h"), F.lit(1).alias("_one")))
    sizes = [r["n"] for r in keyed.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()]
    if all(n <= cap for n in sizes):
        return keyed.select("sample_id", "label")
    block_key = F.conv(F.substring(F.col("_h"), 1, 13), 16, 10).cast("double")
    ranked = running_totals(keyed, ["label"], ["_h", "sample_id"], block_key, ["_one"])
    return ranked.where(F.col("_one_upto") <= cap).select("sample_id", "label")
