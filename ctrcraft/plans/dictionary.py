"""Building the next feature dictionary from the tokens in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.operators import discretize as D
from ctrcraft.operators.encode import latest_ids, token_list
from ctrcraft.operators.ranks import numbered_in_order
from ctrcraft.plans.features import card_rows, complete_profile_rows
from ctrcraft.schema import CARD_COUNT_COLUMNS, CARD_FIXED_CUTS, CARD_TOKEN_COLUMNS, USER_LIST_COLUMNS, user_fixed_cuts
from ctrcraft.sinks.store import read_stored, write_days
from ctrcraft.sources.tables import latest_day, read_table
from ctrcraft.sources.workspace import workspace


def tokens_in_use(profile: DataFrame, raw: DataFrame) -> DataFrame:
    """(feature): distinct tokens that encoding would look up for these users and cards, with fixed cuts."""
    users = D.bucket_user_lists(complete_profile_rows(profile), user_fixed_cuts(), ["dt", "uid"])
    cards = D.bucket_card_counts(card_rows(raw), CARD_FIXED_CUTS, ["dt", "cid", *CARD_TOKEN_COLUMNS])
    of_users = F.flatten(F.array(*[F.coalesce(f"{c}_bucketed", F.array().cast("array<string>")) for c in USER_LIST_COLUMNS]))
    cells = [*CARD_TOKEN_COLUMNS, *[f"{c}_bucketed" for c in CARD_COUNT_COLUMNS]]
    of_cards = F.flatten(F.array(*[F.coalesce(token_list(F.col(c)), F.array().cast("array<string>")) for c in cells]))
    tokens = users.select(F.explode(of_users).alias("feature")).union(cards.select(F.explode(of_cards).alias("feature")))
    return tokens.where((F.col("feature") != "") & ~F.col("feature").contains("-1")).distinct()


def dictionary_build_job(spark: SparkSession, profile: DataFrame, raw: DataFrame, dictionary: DataFrame, day: str, root: str) -> DataFrame:
    """The dictionary of ``day``: known features keep their ids, and tokens seen first on that day get new ones.

    A feature keeps the id of the latest day that lists it, so ids never change their
    meaning. New tokens are numbered from the largest id on, in ascending order. The snapshot replaces
    that of ``day`` in ``root/dictionary``, which the encoding jobs can read; other days stay.
    Returns (feature, id, is_new).
    """
    so_far = dictionary.where(F.col("dt") <= day)
    known = latest_ids(so_far).groupBy("feature").agg(F.max_by("id", "dt").alias("id"))
    largest = so_far.agg(F.max("id").alias("id")).first()["id"]
    first = 0 if largest is None else largest + 1
    used = tokens_in_use(profile.where(F.col("dt") == day), raw.where(F.col("dt") == day))
    new = numbered_in_order(used.join(known, "feature", "left_anti"), "feature", "id")
    snapshot = known.withColumn("is_new", F.lit(False)).union(new.select("feature", F.col("id") + first, F.lit(True)))
    write_days(snapshot.withColumn("dt", F.lit(day)), f"{root}/dictionary", [day])
    return read_dictionary(spark, root).where(F.col("dt") == day).select("feature", "id", "is_new")


def read_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """(feature, id, is_new, dt): all snapshots that :func:`dictionary_build_job` stored under ``root``."""
    return read_stored(spark, f"{root}/dictionary", spark.createDataFrame([], "feature string, id bigint, is_new boolean").schema)


def dictionary_build_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary of the latest day of the user profiles."""
    profile, raw, dictionary = (read_table(spark, tables_dir, t) for t in ("user_tag_profile", "card_feature_raw", "feature_code"))
    return dictionary_build_job(spark, profile, raw, dictionary, latest_day(profile), workspace(spark, tables_dir))
