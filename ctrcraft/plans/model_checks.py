"""Choosing the penalty of the click model, and testing stored models on the day after."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.operators import model as M
from ctrcraft.operators import samples as S
from ctrcraft.plans.model import TrainedModel, ctr_train_jobs, day_samples, day_width, latest_runs, read_weights, store_model
from ctrcraft.sources.tables import latest_day, read_table
from ctrcraft.sources.workspace import materialize, workspace

STRENGTHS = [0.001, 0.003, 0.01, 0.03]
SEARCH = "strength double, objective double, nonzero bigint, test_loss double, auc_roc double"


def feature_deviations(train: DataFrame) -> DataFrame:
    """(id, deviation): the standard deviation (n - 1) of each id's 0/1 feature over the samples ``train``."""
    n = train.count()
    held = train.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count(F.lit(1)).cast("double").alias("k"))
    return held.select("id", F.sqrt((F.col("k") - F.col("k") * F.col("k") / n) / max(n - 1, 1)).alias("deviation"))


def part_counts(ids: DataFrame) -> dict[str, tuple[int, int]]:
    """Samples and different labels of each part ('train', 'test') that has samples."""
    counts = ids.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("labels"))
    return {r["part"]: (r["n"], r["labels"]) for r in counts.collect()}


def penalised_fit(
    spark: SparkSession, vectors: DataFrame, deviations: DataFrame, strength: float
) -> tuple[LogisticRegressionModel, DataFrame, tuple[float, int, float | None, float | None]]:
    """The model fitted with an L1 ``strength``, its scored test samples, and (objective, nonzero, test_loss, auc_roc).

    ``vectors`` has (sample_id, label, part, features), ``deviations`` comes from :func:`feature_deviations`.
    """
    model = M.fit_logistic(vectors.where("part = 'train'"), strength=strength)
    weights = M.weights_frame(spark, model).where("weight != 0")
    penalty = weights.join(deviations, "id").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.abs("weight") * F.col("deviation")), F.lit(0.0)).alias("sum")).first()
    scored = M.predictions(model, vectors, ["sample_id", "label", "part"])
    losses = {r["part"]: r["loss"] for r in scored.groupBy("part").agg(F.avg(M.log_loss(F.col("margin"), F.col("label"))).alias("loss")).collect()}
    test = scored.where("part = 'test'")
    return model, test, (losses["train"] + strength * penalty["sum"], penalty["n"], losses.get("test"), M.area_metrics(test).first()["auc_roc"])


def penalty_search_job(
    spark: SparkSession, samples: DataFrame, dictionary: DataFrame, day: str, model_root: str, strengths: list[float] = STRENGTHS
) -> DataFrame:
    """Fit the click model of ``day`` with each L1 strength and store the one with the least loss on held-out samples.

    The penalty of a weight grows with the standard deviation of its feature, and the intercept
    has none. The chosen model is stored as version '<day>-l1', with its strength in the registry row. Ties go
    to the larger strength. Returns (strength, objective, nonzero, test_loss, auc_roc, chosen), without
    rows if all training samples have one label.
    """
    ids = materialize(day_samples(samples, day))
    train = ids.where("part = 'train'")
    counts = part_counts(ids)
    if counts.get("train", (0, 0))[1] < 2:
        return spark.createDataFrame([], f"{SEARCH}, chosen boolean")
    size = day_width(ids, dictionary, day)
    vectors = materialize(M.vectorize(ids, size).select("sample_id", "label", "part", "features"))
    deviations = materialize(feature_deviations(train))
    rows, models = [], {}
    for strength in strengths:
        model, test, found = penalised_fit(spark, vectors, deviations, strength)
        models[strength] = TrainedModel(model, size, day, test, counts["train"][0], counts.get("test", (0, 0))[0])
        rows.append((strength, *found))
    best = min(rows, key=lambda r: (r[3] if r[3] is not None else 0.0, -r[0]))[0]
    found = spark.createDataFrame(rows, SEARCH).withColumn("chosen", F.col("strength") == best)
    store_model(spark, models[best], model_root, f"{day}-l1", found.where("chosen"), best)
    return found


def next_day_backtest_job(spark: SparkSession, samples: DataFrame, dictionary: DataFrame, model_root: str) -> DataFrame:
    """How the model stored for each day does on the samples of the next calendar day.

    Versions that aren't stored yet are trained first; scoring reads the stored weights of all
    versions at once and fits nothing. Ids that a model lacks add nothing. Days whose next
    day has no samples, and days whose training samples have one label only, have no row.
    Returns (model_dt, test_dt, samples, clicks, predicted_rate, auc_roc).
    """
    ids = materialize(S.sample_ids(samples))
    eve = F.date_sub(F.to_date("dt"), 1).cast("string")
    trainable = ids.where(S.split_part(F.col("sample_id")) == "train").groupBy("dt").agg(F.count_distinct("label").alias("labels")).where("labels = 2")
    # One short row for each day.
    versions = [r["dt"] for r in trainable.join(samples.select(eve.alias("dt")).distinct(), "dt").select("dt").orderBy("dt").collect()]
    if not versions:
        return spark.createDataFrame([], "model_dt string, test_dt string, samples bigint, clicks bigint, predicted_rate double, auc_roc double")
    there = {r["version"] for r in latest_runs(spark, model_root).collect()}
    ctr_train_jobs(spark, samples, dictionary, [day for day in versions if day not in there], model_root)
    scored = M.margins(ids.withColumn("version", eve).where(F.col("version").isin(versions)), read_weights(spark, model_root, versions))
    scored = materialize(scored.withColumn("probability", 1 / (1 + F.exp(-F.col("margin")))))
    rates = scored.groupBy("version", "dt").agg(
        F.count(F.lit(1)).alias("samples"), F.sum(F.col("label").cast("bigint")).alias("clicks"), F.avg("probability").alias("predicted_rate")
    )
    return rates.join(M.roc_areas(scored, "version"), "version").select(
        F.col("version").alias("model_dt"), F.col("dt").alias("test_dt"), "samples", "clicks", "predicted_rate", "auc_roc"
    )


def penalty_search_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The penalty search on the latest day's samples."""
    samples = read_table(spark, tables_dir, "ctr_samples")
    return penalty_search_job(
        spark, samples, read_table(spark, tables_dir, "feature_code"), latest_day(samples), f"{workspace(spark, tables_dir)}/models"
    )


def next_day_backtest_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's stored model on the day after."""
    samples, dictionary = read_table(spark, tables_dir, "ctr_samples"), read_table(spark, tables_dir, "feature_code")
    return next_day_backtest_job(spark, samples, dictionary, f"{workspace(spark, tables_dir)}/models")
