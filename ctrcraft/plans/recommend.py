"""Ranking recalled cards by the click probability of the stored model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrcraft.operators.joins import broadcast_if_small
from ctrcraft.operators.samples import id_set
from ctrcraft.plans.encode_jobs import CARD_CELLS, USER_CELLS, card_feature_encode_job, user_feature_encode_job
from ctrcraft.plans.model import ctr_train_job, read_weights
from ctrcraft.plans.recall import user_card_candidates
from ctrcraft.sinks.store import read_stored, write_days
from ctrcraft.sources.tables import latest_day, read_table
from ctrcraft.sources.workspace import workspace


def weighted_ids(features: DataFrame, key: str, cells: list[str], weights: DataFrame) -> DataFrame:
    """(key, ids): each row's distinct feature ids that have a weight, as structs of id and weight in order of id."""
    each = features.select(key, F.explode(id_set(cells)).alias("id"))
    used = broadcast_if_small(weights.where("weight != 0").select("id", "weight"), bound_by=weights)
    return each.join(used, "id").groupBy(key).agg(F.array_sort(F.collect_list(F.struct("id", "weight"))).alias("ids"))


def _total(ids: Column) -> Column:
    return F.aggregate(ids, F.lit(0.0), lambda total, x: total + x["weight"])


def card_recommendation_job(
    spark: SparkSession, pairs: DataFrame, users: DataFrame, cards: DataFrame, weights: DataFrame, day: str, root: str
) -> DataFrame:
    """Each user's recalled cards of ``day``, ranked by predicted click probability.

    ``pairs`` has (uid, cid), ``users`` and ``cards`` are that day's encoded tables and ``weights`` one
    stored model. The weights of a user's and of a card's ids are summed once each, not per
    pair; an id on both sides counts once, so a pair leaves out those of the card's ids that its
    user has too. Users or cards without features add nothing, and their pairs stay. Equal
    probabilities rank by cid. The day is replaced in ``root/recommendations``. Returns (uid, rank, cid, probability).
    """
    of_card = weighted_ids(cards, "cid", CARD_CELLS, weights)
    # Only these can be on both sides: no more than the model has ids.
    on_cards = of_card.select(F.explode("ids.id").alias("id")).distinct().withColumn("shared", F.lit(True))
    of_user = weighted_ids(users, "uid", USER_CELLS, weights)
    both = of_user.select("uid", F.explode("ids.id").alias("id")).join(broadcast_if_small(on_cards, bound_by=weights), "id")
    shared = both.groupBy("uid").agg(F.collect_list("id").alias("_shared"))
    sums = of_user.select("uid", _total(F.col("ids")).alias("_user")).join(shared, "uid", "left")
    of_card = of_card.select("cid", F.col("ids").alias("_ids"), _total(F.col("ids")).alias("_card"))
    intercept = weights.agg(F.first("intercept")).first()[0]

    rows = pairs.select("uid", "cid").distinct().join(sums, "uid", "left").join(broadcast_if_small(of_card), "cid", "left")
    new = F.filter("_ids", lambda x: ~F.array_contains("_shared", x["id"]))
    card = F.coalesce(F.when(F.col("_shared").isNull(), F.col("_card")).otherwise(_total(new)), F.lit(0.0))
    margin = F.lit(intercept) + F.coalesce("_user", F.lit(0.0)) + card
    scored = rows.select(F.lit(day).alias("dt"), "uid", "cid", (1 / (1 + F.exp(-margin))).alias("probability"))
    # Recall proposes a few dozen cards a user at most.
    rank = F.row_number().over(Window.partitionBy("uid").orderBy(F.desc("probability"), "cid"))
    ranked = scored.select("dt", "uid", rank.alias("rank"), "cid", "probability")
    write_days(ranked, f"{root}/recommendations", [day])
    stored = read_stored(spark, f"{root}/recommendations", ranked.drop("dt").schema)
    return stored.where(F.col("dt") == day).select("uid", "rank", "cid", "probability")


def card_recommendation_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations of the latest day: recall, encoding and training feed the ranking."""
    names = ("user_tag_profile", "tag_card_candidates", "card_feature_raw", "feature_code", "ctr_samples")
    profile, candidates, raw, dictionary, samples = (read_table(spark, tables_dir, t) for t in names)
    day, root = latest_day(samples), f"{workspace(spark, tables_dir)}/recommend"
    pairs = user_card_candidates(profile.where(F.col("dt") == day), candidates.where(F.col("dt") == day))
    users = user_feature_encode_job(spark, profile, dictionary, day, root, publish=False)
    cards = card_feature_encode_job(spark, raw, dictionary, day, root, publish=False)
    ctr_train_job(spark, samples, dictionary, day, f"{root}/models")
    return card_recommendation_job(spark, pairs, users, cards, read_weights(spark, f"{root}/models", [day]), day, root)
