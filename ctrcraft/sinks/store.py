"""Stored outputs: day partitions, completion markers, text files and the message outbox.

All locations are folders the caller passes in (normally under the shared
checkpoint folder). Writes go through Spark's file commit protocol: a task lost
mid-write is retried, and partitions are swapped in only when the job commits.
A day is marked finished only after all of its outputs are committed, so a
restarted run redoes unfinished days whole and skips finished ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ctrcraft.sources.workspace import materialize, stored


def day_path(table_root: str, day: str) -> str:
    return f"{table_root}/dt={day}"


def write_days(df: DataFrame, table_root: str, days: list[str], fmt: str = "parquet") -> None:
    """Replace the partitions ``dt=d`` for every d in ``days`` with the rows of ``df`` (which has ``dt``).

    The days with rows are replaced by one job (dynamic partition overwrite); a listed day
    without new rows is then cleared, whatever it held before, so every listed day ends up
    holding exactly its rows. Other days are untouched.
    """
    rows = stored(df.where(F.col("dt").isin(list(days))))
    filled = {str(r["dt"]) for r in rows.select("dt").distinct().collect()}
    (
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt").format(fmt).save(table_root)
    )
    empty = rows.where(F.lit(False)).drop("dt")
    for d in days:
        if d not in filled:
            empty.write.mode("overwrite").format(fmt).save(day_path(table_root, d))


def read_stored(spark: SparkSession, table_root: str, schema: StructType) -> DataFrame:
    """All stored days of a table written by :func:`write_days`, ``dt`` as a string.

    ``schema`` is the stored schema without ``dt``.
    """
    full = StructType(list(schema.fields) + [StructField("dt", StringType())])
    try:
        return spark.read.schema(full).option("basePath", table_root).parquet(table_root)
    except AnalysisException:
        return spark.createDataFrame([], full)


def write_text(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one line per row of ``column`` as distributed text part files (replacing ``path``)."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_text_days(lines: DataFrame, root: str, days: list[str], column: str = "value") -> None:
    """Write ``column`` as text lines under ``root/dt=<day>`` for every listed day, replacing those days."""
    write_days(lines.select("dt", F.col(column).alias("value")), root, days, fmt="text")


# ---------------------------------------------------------------- progress markers

def mark_done(spark: SparkSession, progress_root: str, job: str, days: list[str] | str) -> None:
    """Record that ``job`` finished ``days``; call only after those days' outputs are committed."""
    days = [days] if isinstance(days, str) else list(days)
    if not days:
        return
    now = _dt.datetime.now(_dt.timezone.utc).isoformat()
    spark.createDataFrame([(d, now) for d in days], "day string, finished_at string").coalesce(1).write.mode("append").parquet(
        f"{progress_root}/{job}"
    )


def done_days(spark: SparkSession, progress_root: str, job: str) -> set[str]:
    """Days ``job`` has finished (one small row per day)."""
    try:
        rows = spark.read.parquet(f"{progress_root}/{job}").select("day").distinct().collect()
    except AnalysisException:
        return set()
    return {r["day"] for r in rows}


# ---------------------------------------------------------------- outbox

OUTBOX_SCHEMA = StructType([
    StructField("key", StringType()), StructField("value", StringType()),
])


def read_outbox(spark: SparkSession, outbox_root: str) -> DataFrame:
    """(dt, mtype, key, value) of every stored message."""
    full = StructType(list(OUTBOX_SCHEMA.fields) + [StructField("dt", StringType()), StructField("mtype", StringType())])
    try:
        df = spark.read.schema(full).option("basePath", outbox_root).parquet(outbox_root)
    except AnalysisException:
        df = spark.createDataFrame([], full)
    return df.select("dt", "mtype", "key", "value")


def merge_outbox(spark: SparkSession, outbox_root: str, batch: DataFrame, mtype: str, days: list[str], whole_days: bool = False) -> None:
    """Upsert a batch of (dt, key, value) messages of type ``mtype`` for ``days`` into the outbox.

    A batch row replaces any stored row with the same (dt, mtype, key); other stored rows
    stay, so re-merging the same batch changes nothing. With ``whole_days`` the batch is
    a complete day's messages and replaces that day's messages of this type outright (a
    redone day then drops keys it no longer produces). The merged partitions are
    checkpointed to the shared folder and swapped in by one dynamic-overwrite job, so the
    write never reads the files it replaces; listed days without messages are cleared
    only with ``whole_days``.
    """
    days = list(days)
    fresh = batch.select(
        F.col("dt").cast("string").alias("dt"), F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    ).where(F.col("dt").isin(days))
    if whole_days:
        merged = fresh
    else:
        kept = read_outbox(spark, outbox_root).where((F.col("mtype") == mtype) & F.col("dt").isin(days)).select("dt", "key", "value")
        merged = kept.join(fresh.select("dt", "key"), ["dt", "key"], "left_anti").unionByName(fresh)
    merged = materialize(merged)
    (
        merged.withColumn("mtype", F.lit(mtype)).select("key", "value", "dt", "mtype").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("dt", "mtype").parquet(outbox_root)
    )
    if whole_days:
        present = {r["dt"] for r in merged.select("dt").distinct().collect()}
        empty = spark.createDataFrame([], OUTBOX_SCHEMA)
        for d in days:
            if d not in present:
                empty.write.mode("overwrite").parquet(f"{outbox_root}/dt={d}/mtype={mtype}")
