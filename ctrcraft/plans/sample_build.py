"""Building tables that training and recall read: samples from encoded features, tag profiles from clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.functions.text import entries
from ctrcraft.operators.asof import latest_before
from ctrcraft.operators.joins import broadcast_if_small
from ctrcraft.operators.samples import accepted_samples
from ctrcraft.plans.encode_jobs import CARD_CELLS, USER_CELLS, card_feature_encode_job, user_feature_encode_job
from ctrcraft.plans.features import card_rows
from ctrcraft.schema import SAMPLE_FEATURE_COLUMNS
from ctrcraft.sinks.store import read_stored, write_days
from ctrcraft.sources.tables import days, latest_day, read_table
from ctrcraft.sources.workspace import stored, workspace


def _plain(cells: list[str]) -> list[Column]:
    """Encoded cells under the names that samples use."""
    return [F.col(c).alias(c.removesuffix("_bucketed")) for c in cells]


def sample_build_job(spark: SparkSession, samples: DataFrame, users: DataFrame, cards: DataFrame, day: str, root: str) -> DataFrame:
    """Training samples of ``day``: its labelled impressions with that day's encoded users and cards.

    ``users`` and ``cards`` are the stored tables of the encoding jobs. A user or card
    without a row that day has '-1' in all its cells, and the sample stays. The samples
    replace the day in ``root/samples``, in the form that the sample export reads.
    """
    shown = accepted_samples(samples.where(F.col("dt") == day)).select("dt", "sample_id", "uid", "cid", F.col("label").cast("int").alias("label"))
    of_user = users.where(F.col("dt") == day).select("uid", *_plain(USER_CELLS))
    of_card = cards.where(F.col("dt") == day).select("cid", *_plain(CARD_CELLS))
    built = shown.join(of_user, "uid", "left").join(broadcast_if_small(of_card), "cid", "left").fillna("-1", SAMPLE_FEATURE_COLUMNS)
    built = built.select("dt", "sample_id", "uid", "cid", "label", *SAMPLE_FEATURE_COLUMNS)
    write_days(built, f"{root}/samples", [day])
    return read_stored(spark, f"{root}/samples", built.drop("dt").schema).where(F.col("dt") == day)


def point_in_time_samples_job(spark: SparkSession, samples: DataFrame, users: DataFrame, cards: DataFrame, root: str) -> DataFrame:
    """Every labelled impression with the user's and the card's latest encoded features from earlier days.

    An impression's day is the UTC date of its time, whichever day delivered it, so nothing
    that became known on that day or later reaches the sample. ``user_dt`` and ``card_dt`` name the
    days used. Without earlier features they are null and the cells '-1'. All days of
    ``samples`` are replaced in ``root/samples_point_in_time``.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int")).cast("string")
    # Read four times below.
    shown = stored(accepted_samples(samples).select("dt", "sample_id", "uid", "cid", F.col("label").cast("int").alias("label"), day.alias("day")))

    def earlier(features: DataFrame, key: str, cells: list[str], name: str) -> DataFrame:
        found = latest_before(shown, features, key).where("version_dt is not null")
        rows = features.select(key, F.col("dt").alias("version_dt"), *_plain(cells))
        # A hot card's impressions all meet the same few rows: broadcast them if they are few, or let the join split them.
        return broadcast_if_small(found.join(rows, [key, "version_dt"]).withColumnRenamed("version_dt", name))

    built = shown.join(earlier(users, "uid", USER_CELLS, "user_dt"), ["uid", "day"], "left")
    built = built.join(earlier(cards, "cid", CARD_CELLS, "card_dt"), ["cid", "day"], "left").fillna("-1", SAMPLE_FEATURE_COLUMNS)
    built = built.select("dt", "sample_id", "uid", "cid", "label", "user_dt", "card_dt", *SAMPLE_FEATURE_COLUMNS)
    write_days(built, f"{root}/samples_point_in_time", days(samples))
    return read_stored(spark, f"{root}/samples_point_in_time", built.drop("dt").schema)


# Families of tags that a card has, and its column for each.
TAG_COLUMNS = {"style": "styleid", "type": "typeid", "area": "areaid"}


def card_tags(raw: DataFrame) -> DataFrame:
    """(cid, tags): distinct tags such as 'style_12' of each card with a single row."""

    def tags(family: str, column: str) -> Column:
        # An underscore and digits follow the column's own name.
        number = F.transform(entries(F.col(column)), lambda t: F.regexp_extract(t, f"^{column}_([0-9]+)$", 1))
        return F.transform(F.filter(number, lambda n: n != ""), lambda n: F.concat(F.lit(f"{family}_"), n))

    found = [F.coalesce(tags(f, c), F.array().cast("array<string>")) for f, c in TAG_COLUMNS.items()]
    return card_rows(raw).select("cid", F.array_distinct(F.concat(*found)).alias("tags"))


def tag_profile_build_job(spark: SparkSession, samples: DataFrame, raw: DataFrame, day: str, root: str) -> DataFrame:
    """Users' weighted tag lists of ``day``: how often they clicked cards with each tag.

    Lists read 'style_0:2,style_7:1', most clicked first, or '-1' without any tag of the family. Users
    without any tag have no row. The profiles replace the day in ``root/tag_profiles``.
    """
    clicks = accepted_samples(samples.where(F.col("dt") == day)).where("label = 1").groupBy("uid", "cid").agg(F.count(F.lit(1)).alias("n"))
    tagged = clicks.join(broadcast_if_small(card_tags(raw.where(F.col("dt") == day))), "cid").select("uid", "n", F.explode("tags").alias("tag"))
    counted = tagged.groupBy("uid", "tag").agg(F.sum("n").alias("n"))
    ranked = counted.groupBy("uid").agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "tag"))).alias("_tags"))

    def cell(family: str) -> Column:
        mine = F.filter("_tags", lambda t: t["tag"].startswith(f"{family}_"))
        text = F.array_join(F.transform(mine, lambda t: F.concat(t["tag"], F.lit(":"), (-t["n"]).cast("string"))), ",")
        return F.when(F.size(mine) > 0, text).otherwise("-1").alias(f"{family}_clicks")

    built = ranked.select(F.lit(day).alias("dt"), "uid", *[cell(f) for f in TAG_COLUMNS])
    write_days(built, f"{root}/tag_profiles", [day])
    return read_stored(spark, f"{root}/tag_profiles", built.drop("dt").schema).where(F.col("dt") == day)


# ---------------------------------------------------------------- queries


def _encoded(spark: SparkSession, tables_dir: str, of_days, root: str) -> tuple[DataFrame, DataFrame]:
    profile, raw, dictionary = (read_table(spark, tables_dir, t) for t in ("user_tag_profile", "card_feature_raw", "feature_code"))
    users = user_feature_encode_job(spark, profile, dictionary, of_days or days(profile), root, publish=False)
    return users, card_feature_encode_job(spark, raw, dictionary, of_days or days(raw), root, publish=False)


def sample_build_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of the latest day, after its users and cards have been encoded."""
    samples, root = read_table(spark, tables_dir, "ctr_samples"), f"{workspace(spark, tables_dir)}/built"
    day = latest_day(samples)
    return sample_build_job(spark, samples, *_encoded(spark, tables_dir, day, root), day, root).drop("dt")


def point_in_time_samples_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of all days with what was known before each impression."""
    root = f"{workspace(spark, tables_dir)}/point_in_time"
    built = point_in_time_samples_job(spark, read_table(spark, tables_dir, "ctr_samples"), *_encoded(spark, tables_dir, None, root), root)
    return built.select("dt", *[c for c in built.columns if c != "dt"])


def tag_profile_build_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag lists of the latest day's clicking users."""
    samples, raw = read_table(spark, tables_dir, "ctr_samples"), read_table(spark, tables_dir, "card_feature_raw")
    return tag_profile_build_job(spark, samples, raw, latest_day(samples), workspace(spark, tables_dir)).drop("dt")
