"""Clicks as they happen: hourly totals by time of display, and users' visits.

Both read labelled samples as a stream and keep state only for what can still change.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ctrcraft.operators.samples import good_label
from ctrcraft.sinks.upserts import read_upserts, write_upserts

HOUR_MICROS = 3_600_000_000
# Away for so long, a user begins a new visit.
VISIT_GAP_MICROS = 30 * 60 * 1_000_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _started(stream: DataFrame, root: str, on_batch) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint")
    return writer.trigger(availableNow=True).start()


# ---------------------------------------------------------------- hourly clicks


def hourly_clicks_stream(source: DataFrame, root: str) -> StreamingQuery:
    """Impressions and clicks per card and hour of display, from days that arrive in order.

    Rows delivered at most one calendar day after the UTC date of their display correct their
    hour; later ones are only counted. Repeats arrive within their day, so a watermark on the
    day of delivery drops what is remembered of samples once two later days have begun. Each batch
    stores the totals of its new samples under its own id, and :func:`hourly_clicks` adds them up.
    """
    shown = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(24 * HOUR_MICROS)).cast("int"))
    late = F.datediff(F.to_date("dt"), shown) > 1
    rows = source.where(good_label()).select(
        F.to_timestamp("dt").alias("delivered"), "sample_id", "cid", F.col("label").cast("bigint").alias("label"), late.alias("late"),
        F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS)).alias("hour"),
    )
    once = rows.withWatermark("delivered", "1 day").dropDuplicatesWithinWatermark(["delivered", "sample_id"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        in_time = (~F.col("late")).cast("bigint")
        totals = batch.groupBy("hour", "cid").agg(
            F.sum(in_time).alias("impressions"), F.sum(in_time * F.col("label")).alias("clicks"), F.sum(1 - in_time).alias("too_late")
        )
        totals.write.mode("overwrite").parquet(f"{root}/hours/batch={batch_id}")

    return _started(once, root, on_batch)


def hourly_clicks(spark: SparkSession, root: str) -> DataFrame:
    """(hour, cid, impressions, clicks, too_late, click_rate) so far."""
    schema = "hour timestamp, cid string, impressions bigint, clicks bigint, too_late bigint"
    try:
        parts = spark.read.schema(schema).parquet(f"{root}/hours")
    except AnalysisException:
        parts = spark.createDataFrame([], schema)
    totals = parts.groupBy("hour", "cid").agg(*[F.sum(c).alias(c) for c in ("impressions", "clicks", "too_late")])
    return totals.withColumn("click_rate", F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")))


# ---------------------------------------------------------------- visits

VISITS = "uid string, visit_start timestamp, visit_end timestamp, impressions bigint, clicks bigint, cards bigint"


def visits_of(samples: DataFrame, gap: int = VISIT_GAP_MICROS) -> DataFrame:
    """The visits in distinct samples (uid, at, cid, label), with times in microseconds."""
    in_order = Window.partitionBy("uid").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(in_order) >= gap, F.lit(False))
    marked = samples.withColumn("_begins", begins.cast("int"))
    numbered = marked.withColumn("_visit", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    found = numbered.groupBy("uid", "_visit").agg(
        F.timestamp_micros(F.min("at")).alias("visit_start"), F.timestamp_micros(F.max("at")).alias("visit_end"),
        F.count(F.lit(1)).alias("impressions"), F.sum(F.col("label").cast("bigint")).alias("clicks"), F.count_distinct("cid").alias("cards"),
    )
    return found.drop("_visit")


def user_visits_stream(source: DataFrame, root: str) -> StreamingQuery:
    """Every user's visits, for samples that arrive in any order, repeats and late ones included.

    Each batch stores the samples that it brings for the first time, and works out the visits of
    their users again. A late sample can join two visits: all visits of its user are then replaced. As
    every sample is remembered, the session must keep streaming state in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    if source.sparkSession.conf.get("spark.sql.streaming.stateStore.providerClass") != ROCKSDB:
        raise ValueError(f"set spark.sql.streaming.stateStore.providerClass to {ROCKSDB}")
    rows = source.where(good_label()).select("uid", "dt", "sample_id", F.unix_micros("ts").alias("at"), "cid", F.col("label").cast("int").alias("label"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("uid", "at", "cid", "label").write.mode("overwrite").parquet(f"{root}/samples/batch={batch_id}")
        samples = batch.sparkSession.read.schema("uid string, at bigint, cid string, label int, batch bigint").parquet(f"{root}/samples")
        touched = samples.where(F.col("batch") == batch_id).select("uid").distinct()
        known = samples.where(F.col("batch") <= batch_id).join(touched, "uid", "left_semi")
        write_upserts(visits_of(known), touched, f"{root}/visits", batch_id)

    return _started(rows.dropDuplicates(["dt", "sample_id"]), root, on_batch)


def user_visits(spark: SparkSession, root: str) -> DataFrame:
    """(uid, visit_start, visit_end, impressions, clicks, cards) so far."""
    return read_upserts(spark, f"{root}/visits", ["uid"], VISITS)
