"""Labelled samples: id sets, quarantine, split, LIBSVM export and its restartable backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.operators import samples as S
from ctrcraft.operators.encode import latest_ids
from ctrcraft.operators.joins import broadcast_if_small
from ctrcraft.operators.model import vector_indices
from ctrcraft.operators.selection import cap_per_class
from ctrcraft.schema import CLASS_CAP
from ctrcraft.sinks.store import done_days, mark_done, read_stored, write_days, write_text_days
from ctrcraft.sources.tables import days, latest_day, read_table
from ctrcraft.sources.workspace import stored, workspace

EXPORT_SCHEMA = "sample_id bigint, label int, line string"
QUARANTINE_SCHEMA = "sample_id bigint, reason string, rows bigint, copies bigint"


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def export_days(spark: SparkSession, samples: DataFrame, days: list[str], out_root: str) -> None:
    """Export the listed days of samples as LIBSVM lines in one Spark job per output.

    Writes, in this order, each replacing exactly the listed days: the quarantine
    (``out_root/quarantine``), a Parquet copy of (sample_id, label, line)
    (``out_root/lines``) and the text lines (``out_root/libsvm/dt=<day>``: one line per
    accepted sample, nothing else). The text is written from the stored copy, so the two
    always agree.
    """
    rows = samples.where(F.col("dt").isin(list(days)))
    # One versions table per run feeds both the quarantine and the accepted samples.
    versions = stored(S.line_versions(rows))
    write_days(S.quarantine_from_versions(versions), f"{out_root}/quarantine", days)
    write_days(S.lines_from_versions(versions), f"{out_root}/lines", days)
    lines = read_stored(spark, f"{out_root}/lines", _schema(spark, EXPORT_SCHEMA)).where(F.col("dt").isin(list(days)))
    write_text_days(lines, f"{out_root}/libsvm", days, "line")


def sample_libsvm_export_job(spark: SparkSession, samples: DataFrame, day: str, out_root: str) -> DataFrame:
    """Export one day of samples as LIBSVM lines; returns the day's (sample_id, label, line)."""
    export_days(spark, samples, [day], out_root)
    lines = read_stored(spark, f"{out_root}/lines", _schema(spark, EXPORT_SCHEMA))
    return lines.where(F.col("dt") == day).select("sample_id", "label", "line")


def export_backfill(spark: SparkSession, samples: DataFrame, out_root: str, progress_root: str, only_days: list[str] | None = None) -> DataFrame:
    """Export every day (or ``only_days``) not yet marked finished; returns all exported rows.

    Each day is marked finished as soon as its files are committed, so a run stopped within
    a day leaves only that day unmarked and the next run replaces it whole; finished days
    are skipped.
    """
    finished = done_days(spark, progress_root, "sample_export")
    wanted = only_days if only_days is not None else days(samples)
    for day in wanted:
        if day not in finished:
            export_days(spark, samples, [day], out_root)
            mark_done(spark, progress_root, "sample_export", day)
    return read_stored(spark, f"{out_root}/lines", _schema(spark, EXPORT_SCHEMA)).select("dt", "sample_id", "label", "line")


def read_libsvm(spark: SparkSession, path: str, width: int) -> DataFrame:
    """(label, size, indices) of LIBSVM files read with Spark's reader at an explicit width."""
    df = spark.read.format("libsvm").option("numFeatures", width).load(path)
    return df.select(F.col("label").cast("double").alias("label"), F.lit(width).cast("int").alias("size"), vector_indices("features").alias("indices"))


# ---------------------------------------------------------------- queries


def sample_feature_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dt, sample_id, label, ids) for every accepted sample of every day."""
    return S.sample_ids(read_table(spark, tables_dir, "ctr_samples"))


def sample_sparse_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dt, sample_id, label, size, indices): binary sparse vectors of a day-wide width."""
    ids = S.sample_ids(read_table(spark, tables_dir, "ctr_samples"))
    widths = S.day_widths(ids, read_table(spark, tables_dir, "feature_code"))
    return ids.join(broadcast_if_small(widths, 100_000), "dt", "inner").select(
        "dt", "sample_id", F.col("label").cast("double").alias("label"), "size",
        F.transform("ids", lambda i: i.cast("int")).alias("indices"),
    )


def sample_label_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dt, sample_id, reason, rows, copies) for samples rejected as conflicting or badly labelled."""
    return S.quarantine(read_table(spark, tables_dir, "ctr_samples"))


def train_test_split_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dt, sample_id, part): the salted-hash split of every accepted sample."""
    ids = S.accepted_samples(read_table(spark, tables_dir, "ctr_samples"))
    return ids.select("dt", "sample_id", S.split_part(F.col("sample_id")).alias("part"))


def class_capped_sample_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sample_id, label): up to 100,000 samples per label of the latest day, by stable hash."""
    samples = read_table(spark, tables_dir, "ctr_samples")
    day = latest_day(samples)
    acc = S.accepted_samples(samples.where(F.col("dt") == day)).select("sample_id", F.col("label").cast("int").alias("label"))
    return cap_per_class(acc, CLASS_CAP)


def late_sample_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dt, ts_day, samples, clicks, gap_days): rows delivered in a later day than their impression."""
    df = read_table(spark, tables_dir, "ctr_samples")
    days_since_epoch = F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int")
    ts_day = F.date_format(F.date_from_unix_date(days_since_epoch), "yyyy-MM-dd")
    late = df.withColumn("ts_day", ts_day).where(F.col("ts").isNotNull() & (F.col("ts_day") < F.col("dt"))).distinct()
    return late.groupBy("dt", "ts_day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("clicks"),
    ).select(
        "dt", "ts_day", "samples", "clicks",
        F.datediff(F.to_date("dt"), F.to_date("ts_day")).cast("int").alias("gap_days"),
    )


def sample_libsvm_export_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The LIBSVM export job for the latest day, writing under the workspace."""
    samples = read_table(spark, tables_dir, "ctr_samples")
    day = latest_day(samples)
    return sample_libsvm_export_job(spark, samples, day, f"{workspace(spark, tables_dir)}/export")


def libsvm_read_back_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, size, indices) of every exported line of every day, read back with Spark's LIBSVM reader."""
    samples = read_table(spark, tables_dir, "ctr_samples")
    ws = workspace(spark, tables_dir)
    exported = export_backfill(spark, samples, f"{ws}/export", f"{ws}/progress")
    # Positions ascend from 1, so the last one of a line is its largest id plus one.
    last = F.regexp_extract("line", " ([0-9]+):1$", 1).try_cast("bigint")
    width = exported.agg(F.max(last).alias("m")).first()["m"] or 0
    paths = [f"{ws}/export/libsvm/dt={r['dt']}" for r in exported.select("dt").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], "label double, size int, indices array<int>")
    return read_libsvm(spark, paths, max(width, 1))


def click_rate_by_card_type(samples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(dt, card_type, impressions, clicks, ctr): observed click rate per day and card type.

    Each accepted sample's ``typeid`` cell holds the dictionary ids of its card's type
    tokens; they are decoded with the same day's dictionary (largest id per feature, so
    an id maps back to the token that encoding used). A sample counts once per distinct
    type token; ids with no token are reported as 'unknown'.
    """
    acc = S.accepted_samples(samples).select("dt", "sample_id", F.col("label").cast("int").alias("label"), "typeid")
    typed = acc.select(
        "dt", "sample_id", "label", F.explode_outer(F.array_distinct(S.cell_ids(F.col("typeid")))).alias("id")
    )
    tokens = latest_ids(dictionary).select("dt", "id", F.col("feature").alias("card_type"))
    j = typed.join(tokens, ["dt", "id"], "left").select(
        "dt", "sample_id", "label", F.coalesce("card_type", F.lit("unknown")).alias("card_type")
    ).distinct()
    g = j.groupBy("dt", "card_type").agg(F.count(F.lit(1)).alias("impressions"), F.sum("label").cast("bigint").alias("clicks"))
    return g.select("dt", "card_type", "impressions", "clicks", (F.col("clicks") / F.col("impressions")).alias("ctr"))


def click_rate_by_card_type_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate per day and decoded card type token, over every accepted sample."""
    return click_rate_by_card_type(read_table(spark, tables_dir, "ctr_samples"), read_table(spark, tables_dir, "feature_code"))
