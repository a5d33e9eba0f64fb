"""Click-through logistic regression: vectors, fit, scores, metrics and the model record.

Fitting uses ``pyspark.ml.classification.LogisticRegression`` (distributed
L-BFGS: executors compute gradients, the driver holds only the coefficient
vector). Metrics are computed with DataFrame aggregations over distinct scores,
whose running totals are distributed (see ``operators.ranks``).
"""

from __future__ import annotations

import json
import sys

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ctrcraft.operators.joins import broadcast_if_small
from ctrcraft.operators.ranks import running_totals
from ctrcraft.sources.workspace import materialize

MAX_ITER = 200
TOLERANCE = 1e-6


def vectorize(ids: DataFrame, size: int, ids_col: str = "ids", out: str = "features") -> DataFrame:
    """Adds a binary sparse vector of width ``size`` with 1.0 at each id (id i is position i).

    Built in the JVM by a CountVectorizerModel whose vocabulary term i is the text of i.
    """
    vocab = [str(i) for i in range(size)]
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="_id_terms", outputCol=out, binary=True)
    with_terms = ids.withColumn("_id_terms", F.transform(ids_col, lambda i: i.cast("string")))
    return cv.transform(with_terms).drop("_id_terms")


def vector_indices(vec_col: str) -> F.Column:
    """Positions of the non-zero entries of a vector column, as ``array<int>``."""
    v = F.unwrap_udt(vec_col)
    sparse = F.zip_with(v["indices"], v["values"], lambda i, x: F.struct(i.alias("i"), x.alias("x")))
    dense = F.transform(v["values"], lambda x, i: F.struct(i.alias("i"), x.alias("x")))
    pairs = F.when(v["type"] == 0, sparse).otherwise(dense)
    return F.transform(F.filter(pairs, lambda p: p["x"] != 0), lambda p: p["i"])


def fit_logistic(train: DataFrame, features: str = "features", label: str = "label", strength: float = 0.0) -> LogisticRegressionModel:
    """Binary logistic regression with intercept and standardised features.

    ``strength`` is that of an L1 penalty on the weights of the standardised features; 0 means none.
    The fit summarises the rows before it keeps them in its own form. They are held on disk until then, so
    that vectors are built once and memory stays free for what every iteration reads.
    """
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, maxIter=MAX_ITER, tol=TOLERANCE,
        regParam=strength, elasticNetParam=1.0, standardization=True, fitIntercept=True, family="binomial",
    )
    rows = train.select(features, F.col(label).cast("double").alias(label)).persist(StorageLevel.DISK_ONLY)
    try:
        return lr.fit(rows)
    finally:
        rows.unpersist()


def predictions(model: LogisticRegressionModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns with margin, probability = 1/(1+exp(-margin)) and prediction (probability > 0.5)."""
    scored = model.transform(rows).select(*keep, vector_to_array("rawPrediction")[1].alias("margin"))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return scored.select(*keep, "margin", prob.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def weights_frame(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """(id, weight, intercept): the model's coefficients by 0-based id (model-sized)."""
    coef = model.coefficients.toArray().tolist()
    b = float(model.intercept)
    return spark.createDataFrame([(i, float(w), b) for i, w in enumerate(coef)], "id bigint, weight double, intercept double")


def loss_frame(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """(iteration, loss): the training objective after every iteration, from 0."""
    hist = list(model.summary.objectiveHistory)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(hist)], "iteration int, loss double")


def model_record(model: LogisticRegressionModel) -> str:
    """Compact JSON of the weights: sparse when 1.5 * (non-zeros + 1) < size, else dense.

    A fit on samples of one class has an infinite intercept. JSON can't hold it, so the
    largest double of its sign stands for it, which gives the same probabilities.
    """
    coef = model.coefficients.toArray().tolist()
    size = len(coef)
    b = max(-sys.float_info.max, min(float(model.intercept), sys.float_info.max))
    nz = [(i, w) for i, w in enumerate(coef) if w != 0.0]
    if 1.5 * (len(nz) + 1) < size:
        rec = {"type": 0, "size": size, "indices": [i for i, _ in nz], "values": [w for _, w in nz], "intercept": b}
    else:
        rec = {"type": 1, "values": coef, "intercept": b}
    return json.dumps(rec, separators=(",", ":"), allow_nan=False)


def log_loss(margin: Column, label: Column) -> Column:
    """Natural log loss of a 0/1 label at a margin of any size."""
    return F.greatest(margin, F.lit(0.0)) - margin * label + F.log1p(F.exp(-F.abs(margin)))


def margins(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Adds ``margin`` to samples (version, dt, sample_id, label, ids): the model's intercept plus the weights of their ids.

    ``weights`` has (version, id, weight, intercept); ids that a version lacks add nothing, and
    samples of a version without weights are left out.
    """
    used = weights.where("weight != 0").select("version", "id", "weight")
    each = samples.withColumn("id", F.explode_outer("ids")).join(broadcast_if_small(used, bound_by=weights), ["version", "id"], "left")
    summed = each.groupBy("version", "dt", "sample_id", "label").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("_sum"))
    # One row for each version.
    intercepts = F.broadcast(weights.groupBy("version").agg(F.first("intercept").alias("intercept")))
    return summed.join(intercepts, "version").select("version", "dt", "sample_id", "label", (F.col("_sum") + F.col("intercept")).alias("margin"))


def roc_areas(scored: DataFrame, by: str, score: str = "probability", label: str = "label") -> DataFrame:
    """(by, auc_roc): the ROC area of each group, with tied scores counted half; null if all labels are equal."""
    lab = F.col(label).cast("bigint")
    g = scored.groupBy(by, F.col(score).alias("score")).agg(F.sum(lab).alias("a"), F.sum(1 - lab).alias("b"))
    upto = running_totals(g, [by], [F.col("score").desc()], -F.col("score"), ["a"])
    sums = upto.groupBy(by).agg(
        F.sum(F.col("b") * (F.col("a_upto") - F.col("a") / 2)).alias("_area"), (F.sum("a") * F.sum("b")).cast("double").alias("_pairs")
    )
    return sums.select(by, F.when(F.col("_pairs") > 0, F.col("_area") / F.col("_pairs")).alias("auc_roc"))


def _score_groups(scored: DataFrame, score: str, label: str) -> DataFrame:
    lab = F.col(label).cast("bigint")
    g = scored.groupBy(F.col(score).alias("score")).agg(F.sum(lab).alias("a"), F.sum(1 - lab).alias("b"))
    return running_totals(g, [], [F.col("score").desc()], -F.col("score"), ["a", "b"])


def area_metrics(scored: DataFrame, score: str = "probability", label: str = "label") -> DataFrame:
    """One row (auc_roc, auc_pr, positives, negatives) with tied scores grouped.

    Groups of equal score are taken in descending score with running totals TP and FP
    (including the group): ROC area = sum b(TP - a/2) / (PQ); PR area = sum (a/P)(p +
    previous p)/2 with p = TP/(TP+FP), the first group using its own p as the previous.
    """
    c = _score_groups(scored, score, label)
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    tp, fp = F.col("a_upto").cast("double"), F.col("b_upto").cast("double")
    p = tp / (tp + fp)
    tp0, fp0 = tp - a, fp - b
    prev = F.when(tp0 + fp0 == 0, p).otherwise(tp0 / (tp0 + fp0))
    agg = c.agg(
        F.sum(b * (tp - a / 2)).alias("_roc"),
        F.sum(a * (p + prev)).alias("_pr"),
        F.sum("a").alias("positives"),
        F.sum("b").alias("negatives"),
    )
    P, Q = F.col("positives").cast("double"), F.col("negatives").cast("double")
    return agg.select(
        F.when(P * Q > 0, F.col("_roc") / (P * Q)).alias("auc_roc"),
        F.when(P > 0, F.col("_pr") / (2 * P)).alias("auc_pr"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
    )


def calibration(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Predicted and observed click rates in ``groups`` groups of rising probability.

    Samples ordered by probability and then id are cut into consecutive groups whose sizes
    differ by at most one, larger ones first; with fewer samples than groups, each is a group
    of its own. Positions come from distributed running totals.
    """
    rows = scored.select("sample_id", "label", "probability", F.lit(1).alias("n"))
    placed = materialize(running_totals(rows, [], ["probability", "sample_id"], F.col("probability"), ["n"]))
    size, larger = divmod(placed.count(), groups)
    at, edge = F.col("n_upto") - 1, larger * (size + 1)
    group = F.when(at < edge, F.floor(at / (size + 1))).otherwise(larger + F.floor((at - edge) / max(size, 1)))
    return placed.groupBy((group + 1).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum(F.col("label").cast("bigint")).alias("clicks"),
        F.avg("label").alias("observed_rate"), F.avg("probability").alias("predicted_rate"),
        F.min("probability").alias("min_probability"), F.max("probability").alias("max_probability"),
    )


def binned_roc_area(scored: DataFrame, bins: int = 1000, score: str = "probability", label: str = "label") -> DataFrame:
    """ROC area with scores coarsened into at most ``bins`` groups of consecutive scores.

    Bin edges are approximate score quantiles (a bounded sketch); each bin is then one
    tied group, so the final pass runs over at most ``bins`` rows.
    """
    lab = F.col(label).cast("bigint")
    fractions = [i / bins for i in range(1, bins)]
    edges = scored.agg(F.percentile_approx(score, fractions, 100 * bins).alias("_e")).withColumn("_one", F.lit(1))
    binned = (
        scored.withColumn("_one", F.lit(1))
        .join(F.broadcast(edges), "_one")
        .select(F.size(F.filter("_e", lambda e: e < F.col(score))).alias("bin"), lab.alias("_l"))
        .groupBy("bin").agg(F.sum("_l").alias("a"), F.sum(1 - F.col("_l")).alias("b"))
    )
    # At most `bins` rows remain, so one ordered window over them is bounded.
    w = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = binned.withColumn("tp", F.sum("a").over(w))
    agg = cum.agg(F.sum(F.col("b") * (F.col("tp") - F.col("a") / 2)).alias("_s"), F.sum("a").alias("P"), F.sum("b").alias("Q"))
    return agg.select((F.col("_s") / F.nullif(F.col("P") * F.col("Q"), F.lit(0))).alias("auc_roc"))
