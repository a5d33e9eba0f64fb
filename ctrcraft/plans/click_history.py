"""What past clicks say: reports at every level, cards' trailing click rates, and clicks that came late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrcraft.operators.samples import accepted_samples
from ctrcraft.sinks.store import read_stored, write_days
from ctrcraft.sources.tables import days, read_table
from ctrcraft.sources.workspace import workspace

SUMMARY = "typeid string, areaid string, impressions bigint, clicks bigint, users binary"
# A sketch of 2 ** 14 registers counts distinct users with a standard error of about 0.8 %.
SKETCH_BITS = 14
HISTORY_DAYS = 7
DAY_MICROS = 86_400_000_000


def summarize_days(samples: DataFrame, of_days: list[str], root: str) -> None:
    """Replaces the stored summaries of ``of_days`` under ``root/click_summary``: one row per card type and area."""
    cell = lambda c: F.when(F.col(c) != "", F.col(c)).otherwise("-1").alias(c)
    rows = accepted_samples(samples.where(F.col("dt").isin(of_days))).select("dt", cell("typeid"), cell("areaid"), "uid", "label")
    summary = rows.groupBy("dt", "typeid", "areaid").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum(F.col("label").cast("bigint")).alias("clicks"),
        F.hll_sketch_agg("uid", SKETCH_BITS).alias("users"),
    )
    write_days(summary, f"{root}/click_summary", of_days)


def click_report(spark: SparkSession, root: str) -> DataFrame:
    """(dt, typeid, areaid, impressions, clicks, click_rate, users) at all eight levels, from stored summaries alone.

    A column that a level sums over is null. Distinct users are estimated from merged sketches,
    as a user seen on several days, types or areas counts once.
    """
    stored = read_stored(spark, f"{root}/click_summary", spark.createDataFrame([], SUMMARY).schema)
    levels = stored.cube("dt", "typeid", "areaid").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.hll_union_agg("users").alias("_users")
    )
    # Without samples there is no grand total either.
    return levels.where("impressions > 0").select(
        "dt", "typeid", "areaid", "impressions", "clicks", (F.col("clicks") / F.col("impressions")).alias("click_rate"),
        F.hll_sketch_estimate("_users").alias("users"),
    )


def card_click_history(samples: DataFrame, window: int = HISTORY_DAYS) -> DataFrame:
    """(dt, cid, impressions, clicks, active_days, click_rate) over the ``window`` calendar days before each day.

    A card's daily totals are summed first, so a hot card has one row a day; each then counts
    towards the days after it. Only days with samples get rows, and never from their own samples.
    """
    daily = accepted_samples(samples).groupBy("dt", "cid").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("bigint")).alias("c"))
    after = F.transform(F.sequence(F.lit(1), F.lit(window)), lambda i: F.date_add(F.to_date("dt"), i).cast("string"))
    # One row for each day.
    known = F.broadcast(samples.select("dt").distinct())
    totals = daily.select("cid", "n", "c", F.explode(after).alias("dt")).join(known, "dt").groupBy("dt", "cid").agg(
        F.sum("n").alias("impressions"), F.sum("c").alias("clicks"), F.count(F.lit(1)).cast("int").alias("active_days")
    )
    return totals.withColumn("click_rate", F.col("clicks") / F.col("impressions"))


def delayed_click_labels(samples: DataFrame, within_micros: int = DAY_MICROS) -> DataFrame:
    """(sample_id, uid, cid, ts, later_clicks, click_id, click_ts): impressions passed over, but clicked soon after.

    A click counts if the same user clicked the same card later, by ``within_micros`` at most. A range of
    time over each user's impressions of a card finds them, so no pair of samples is formed. ``click_id`` is the earliest
    such click, of those at the same time the one with the smallest id.
    """
    rows = accepted_samples(samples).withColumn("_at", F.unix_micros("ts"))
    later = Window.partitionBy("uid", "cid").orderBy("_at").rangeBetween(1, within_micros)
    click = F.when(F.col("label") == 1, F.struct("ts", "sample_id"))
    found = rows.withColumn("later_clicks", F.count(click).over(later)).withColumn("_first", F.min(click).over(later))
    return found.where("label = 0 and later_clicks > 0").select(
        "sample_id", "uid", "cid", "ts", "later_clicks", F.col("_first.sample_id").alias("click_id"), F.col("_first.ts").alias("click_ts")
    )


def click_report_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click report over all days, each summarised once."""
    samples, root = read_table(spark, tables_dir, "ctr_samples"), workspace(spark, tables_dir)
    summarize_days(samples, days(samples), root)
    return click_report(spark, root)


def card_click_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card's click rate over the seven days before each day."""
    return card_click_history(read_table(spark, tables_dir, "ctr_samples"))


def delayed_click_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions whose card the same user clicked within a day."""
    return delayed_click_labels(read_table(spark, tables_dir, "ctr_samples"))
