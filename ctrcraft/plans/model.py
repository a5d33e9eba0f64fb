"""Feature selection and click-through model training, evaluation and storage."""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.operators import model as M
from ctrcraft.operators import samples as S
from ctrcraft.operators.selection import chi_square, top_by_statistic
from ctrcraft.schema import SELECTED_FEATURES
from ctrcraft.sinks.store import write_text
from ctrcraft.sources.tables import latest_day, read_table
from ctrcraft.sources.workspace import materialize, workspace

# ---------------------------------------------------------------- selection


def chi_square_scores(samples: DataFrame) -> DataFrame:
    """(dt, id, a, b, statistic) over every accepted sample, per day."""
    return chi_square(S.sample_ids(samples), ["dt"])


def feature_selection_job(spark: SparkSession, samples: DataFrame, day: str, allow_path: str, k: int = SELECTED_FEATURES) -> DataFrame:
    """Score the ids of ``day`` by chi-square and keep the k best; write them as the allow-list.

    The allow-list file holds one line: the kept ids ascending, joined by ','. Returns
    (rank, id, statistic). All samples count; there is no per-class cap.
    """
    top = top_by_statistic(chi_square_scores(samples.where(F.col("dt") == day)), k).select("rank", "id", "statistic")
    top = materialize(top)
    line = top.agg(F.array_join(F.array_sort(F.collect_list("id")), ",").alias("value"))
    write_text(line.coalesce(1), allow_path)
    return top


# ---------------------------------------------------------------- training


@dataclass
class TrainedModel:
    model: LogisticRegressionModel
    size: int
    day: str
    scored: DataFrame  # test rows: sample_id, label, margin, probability, prediction
    n_train: int
    n_test: int


def day_samples(samples: DataFrame, day: str) -> DataFrame:
    """(dt, sample_id, label, ids, part) of the accepted samples of ``day``."""
    ids = S.sample_ids(samples.where(F.col("dt") == day))
    return ids.withColumn("part", S.split_part(F.col("sample_id")))


def day_width(ids: DataFrame, dictionary: DataFrame, day: str) -> int:
    """1 + the larger of the day's largest dictionary id and largest sample id (one number to the driver)."""
    w = S.day_widths(ids, dictionary.where(F.col("dt") == day)).agg(F.max("size").alias("s")).first()["s"]
    return int(w) if w is not None else 1


def train_day(spark: SparkSession, samples: DataFrame, dictionary: DataFrame, day: str, keep_ids: list[int] | None = None) -> TrainedModel:
    """Fit the day's model on its training part and score its test part.

    With ``keep_ids`` each sample's ids are cut down to those ids (samples left empty stay).
    The day's id sets are checkpointed once, so the width, the fit's passes and the
    scoring all read the same rows without repeating the de-duplication.
    """
    ids = materialize(day_samples(samples, day))
    size = day_width(ids, dictionary, day)
    if keep_ids is not None:
        allowed = F.array(*[F.lit(int(i)) for i in keep_ids]).cast("array<bigint>")
        ids = ids.withColumn("ids", F.filter("ids", lambda i: F.array_contains(allowed, i)))
    vec = M.vectorize(ids, size).select("sample_id", "label", "part", "features")
    counts = {r["part"]: r["n"] for r in ids.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    model = M.fit_logistic(vec.where(F.col("part") == "train"))
    scored = M.predictions(model, vec.where(F.col("part") == "test"), ["sample_id", "label"])
    return TrainedModel(model, size, day, scored, counts.get("train", 0), counts.get("test", 0))


# Models that are fitted at the same time.
PARALLEL_FITS = 4
REGISTRY = "sequence int, version string, completed_at string, run string, strength double"


def store_model(spark: SparkSession, tm: TrainedModel, model_root: str, version: str, metrics: DataFrame, strength: float | None = None) -> None:
    """Store weights, model record and metrics of one run, then append the registry row.

    Every run has folders of its own, which its registry row names, so training a version
    again leaves the files of the earlier run as they are. The registry row goes last: a run stopped
    before leaves no entry. Registry rows are appended, never rewritten.
    """
    run = f"r{uuid.uuid4().hex}"
    M.weights_frame(spark, tm.model).write.parquet(f"{model_root}/weights/run={run}")
    spark.createDataFrame([(M.model_record(tm.model),)], "value string").coalesce(1).write.text(f"{model_root}/records/run={run}")
    metrics.write.parquet(f"{model_root}/metrics/run={run}")
    seq = next_sequence(spark, model_root)
    now = _dt.datetime.now(_dt.timezone.utc).isoformat()
    spark.createDataFrame([(seq, version, now, run, strength)], REGISTRY).write.mode("append").parquet(f"{model_root}/registry")


def latest_runs(spark: SparkSession, model_root: str) -> DataFrame:
    """(version, run): the last completed run of each stored version."""
    try:
        registry = spark.read.schema(REGISTRY).parquet(f"{model_root}/registry")
    except AnalysisException:
        registry = spark.createDataFrame([], REGISTRY)
    return registry.groupBy("version").agg(F.max_by("run", "sequence").alias("run"))


def read_weights(spark: SparkSession, model_root: str, versions: list[str]) -> DataFrame:
    """(version, id, weight, intercept) of stored versions, from the last completed run of each."""
    runs = latest_runs(spark, model_root).where(F.col("version").isin(versions))
    weights = spark.read.parquet(f"{model_root}/weights")
    # The registry has a row for each run, so the runs wanted are few.
    return weights.join(F.broadcast(runs), "run").select("version", "id", "weight", "intercept")


def next_sequence(spark: SparkSession, model_root: str) -> int:
    try:
        m = spark.read.parquet(f"{model_root}/registry").agg(F.max("sequence").alias("m")).first()["m"]
    except AnalysisException:
        m = None
    return 1 if m is None else int(m) + 1


def read_registry(spark: SparkSession, model_root: str) -> DataFrame:
    """(sequence, version, latest): the stored versions; the highest sequence is the latest."""
    try:
        reg = spark.read.parquet(f"{model_root}/registry")
    except AnalysisException:
        return spark.createDataFrame([], "sequence int, version string, latest boolean")
    top = reg.agg(F.max("sequence").alias("m")).first()["m"]
    return reg.select(
        F.col("sequence").cast("int").alias("sequence"), "version", (F.col("sequence") == F.lit(top)).alias("latest")
    )


def ctr_train_job(spark: SparkSession, samples: DataFrame, dictionary: DataFrame, day: str, model_root: str, version: str | None = None) -> DataFrame:
    """Train on ``day``, evaluate on its held-out samples and store the model as ``version`` (default the day).

    Returns one row (n_train, n_test, auc_roc, auc_pr, final_loss).
    """
    tm = train_day(spark, samples, dictionary, day)
    return _evaluate_and_store(spark, tm, model_root, version or day)


def ctr_train_jobs(spark: SparkSession, samples: DataFrame, dictionary: DataFrame, days: list[str], model_root: str) -> None:
    """:func:`ctr_train_job` for each of ``days``, with the day as version.

    Some models are fitted at the same time, as one fit alone leaves machines idle between its many short passes.
    They are stored in the order of ``days``; if a fit fails, the days before it stay stored.
    """

    def fitted(day: str) -> tuple[TrainedModel, DataFrame]:
        tm = train_day(spark, samples, dictionary, day)
        return tm, _evaluated(spark, tm)

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(fitted), day) for day in days]
        try:
            for day, fit in zip(days, started, strict=True):
                tm, metrics = fit.result()
                store_model(spark, tm, model_root, day, metrics.withColumn("version", F.lit(day)))
        finally:
            for fit in started:
                fit.cancel()


def _evaluated(spark: SparkSession, tm: TrainedModel) -> DataFrame:
    hist = list(tm.model.summary.objectiveHistory)
    areas = M.area_metrics(tm.scored).first()
    row = (tm.n_train, tm.n_test, areas["auc_roc"], areas["auc_pr"], float(hist[-1]) if hist else None)
    return spark.createDataFrame([row], "n_train bigint, n_test bigint, auc_roc double, auc_pr double, final_loss double")


def _evaluate_and_store(spark: SparkSession, tm: TrainedModel, model_root: str, version: str) -> DataFrame:
    out = _evaluated(spark, tm)
    store_model(spark, tm, model_root, version, out.withColumn("version", F.lit(version)))
    return out


def selected_feature_retrain(spark: SparkSession, samples: DataFrame, dictionary: DataFrame, day: str, model_root: str, allow_path: str) -> DataFrame:
    """Select the day's ten best ids, retrain on only those and store the model as a new version.

    The allow-list written by the selection step is read back and used, so the model
    matches the published list. Returns (n_train, n_test, auc_roc, auc_pr).
    """
    feature_selection_job(spark, samples, day, allow_path)
    line = spark.read.text(allow_path).first()
    keep = [int(x) for x in line["value"].split(",") if x] if line and line["value"] else []
    tm = train_day(spark, samples, dictionary, day, keep_ids=keep)
    out = _evaluate_and_store(spark, tm, model_root, f"{day}-selected")
    return out.select("n_train", "n_test", "auc_roc", "auc_pr")


# ---------------------------------------------------------------- queries


def _latest(spark: SparkSession, tables_dir: str):
    samples = read_table(spark, tables_dir, "ctr_samples")
    return samples, read_table(spark, tables_dir, "feature_code"), latest_day(samples)


def chi_square_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chi_square_scores(read_table(spark, tables_dir, "ctr_samples"))


def top_features_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dt, rank, id, statistic): the ten best ids of every day."""
    return top_by_statistic(chi_square_scores(read_table(spark, tables_dir, "ctr_samples")), SELECTED_FEATURES)


def feature_selection_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples, _, day = _latest(spark, tables_dir)
    return feature_selection_job(spark, samples, day, f"{workspace(spark, tables_dir)}/allow_list/dt={day}")


def ctr_train_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples, dictionary, day = _latest(spark, tables_dir)
    return ctr_train_job(spark, samples, dictionary, day, f"{workspace(spark, tables_dir)}/models")


def logistic_fit_weights_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, weight, intercept) of the latest day's fit."""
    samples, dictionary, day = _latest(spark, tables_dir)
    return M.weights_frame(spark, train_day(spark, samples, dictionary, day).model)


def ctr_predictions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sample_id, label, margin, probability, prediction) of the latest day's test samples."""
    samples, dictionary, day = _latest(spark, tables_dir)
    return train_day(spark, samples, dictionary, day).scored


def training_loss_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples, dictionary, day = _latest(spark, tables_dir)
    return M.loss_frame(spark, train_day(spark, samples, dictionary, day).model)


def holdout_roc_area_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples, dictionary, day = _latest(spark, tables_dir)
    return M.area_metrics(train_day(spark, samples, dictionary, day).scored).select("auc_roc", "positives", "negatives")


def holdout_pr_area_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples, dictionary, day = _latest(spark, tables_dir)
    return M.area_metrics(train_day(spark, samples, dictionary, day).scored).select("auc_pr")


def roc_area_binned_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples, dictionary, day = _latest(spark, tables_dir)
    return M.binned_roc_area(train_day(spark, samples, dictionary, day).scored, 1000)


def holdout_calibration_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and observed click rates per probability decile of the latest day's test samples."""
    samples, dictionary, day = _latest(spark, tables_dir)
    return M.calibration(train_day(spark, samples, dictionary, day).scored)


def model_json_record_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(version, value): the compact JSON record of the latest day's model."""
    samples, dictionary, day = _latest(spark, tables_dir)
    rec = M.model_record(train_day(spark, samples, dictionary, day).model)
    return spark.createDataFrame([(day, rec)], "version string, value string")


def selected_feature_retrain_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples, dictionary, day = _latest(spark, tables_dir)
    ws = workspace(spark, tables_dir)
    return selected_feature_retrain(spark, samples, dictionary, day, f"{ws}/models", f"{ws}/allow_list/dt={day}")
