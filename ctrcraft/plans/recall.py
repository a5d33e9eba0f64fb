"""Recall: user -> style tags, style tag -> cards, card -> items, and their chains.

The ``*_query`` functions run over every day; the ``*_job`` functions run one day
and publish (messages to the outbox, or JSON lines to files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.operators import recall as R
from ctrcraft.operators.joins import broadcast_if_small
from ctrcraft.operators.samples import accepted_samples
from ctrcraft.operators.messages import card_item_records, tag_card_messages, user_tag_messages
from ctrcraft.schema import CARDS_PER_TAG, ITEMS_PER_CARD, TAGS_PER_USER
from ctrcraft.sinks.store import mark_done, merge_outbox, read_outbox, read_stored, write_days, write_text_days
from ctrcraft.sources.tables import latest_day, read_table
from ctrcraft.sources.workspace import workspace

# ---------------------------------------------------------------- user -> tags, row-level steps


def valid_tag_signals(profile: DataFrame) -> DataFrame:
    """(dt, uid, side, position, name, tag, value): usable style click and time entries."""
    return R.signal_rows(R.profile_rows(profile))


def normalized_tag_signals(profile: DataFrame) -> DataFrame:
    """(dt, uid, side, tag, norm): one value per tag and side, divided by the side's maximum."""
    return R.normalized_signals(valid_tag_signals(profile))


def tag_affinity(profile: DataFrame) -> DataFrame:
    """(dt, uid, tag, s): clicks norm + time norm for tags on both sides."""
    return R.affinity(normalized_tag_signals(profile))


def user_top_tags(profile: DataFrame, n: int = TAGS_PER_USER, prefix: str = "style") -> DataFrame:
    """(dt, uid, rank, tag, score): each user's n best style tags per day."""
    return R.user_top_tags(profile, n, prefix)


def tag_top_cards(candidates: DataFrame, n: int = CARDS_PER_TAG, prefix: str = "style") -> DataFrame:
    """(dt, profile, rank, cid, value, score): each tag's n lowest-valued cards per day."""
    return R.tag_top_cards(candidates, n, prefix)


def card_top_items(members: DataFrame, ranks: DataFrame, n: int = ITEMS_PER_CARD) -> DataFrame:
    """(dt, cid, rank, aid, sorting, score): each card's n best-ranked items per day."""
    return R.card_top_items(R.card_item_pairs(members, ranks), n)


def user_card_candidates(profile: DataFrame, candidates: DataFrame) -> DataFrame:
    """(dt, uid, tag_rank, card_rank, tag, cid, tag_score, card_score): cards reachable from top tags.

    The tag side has at most 3 rows per user and the card side at most 10 rows per
    tag, so the join on (dt, tag) fans out by at most 10 and is skew-free on the
    card side; a popular tag is handled by adaptive skew-join splitting.
    """
    t = user_top_tags(profile).select("dt", "uid", F.col("rank").alias("tag_rank"), "tag", F.col("score").alias("tag_score"))
    c = tag_top_cards(candidates).select(
        "dt", F.col("profile").alias("tag"), F.col("rank").alias("card_rank"), "cid", F.col("score").alias("card_score")
    )
    return t.join(c, ["dt", "tag"], "inner").select("dt", "uid", "tag_rank", "card_rank", "tag", "cid", "tag_score", "card_score")


def user_item_candidates(profile: DataFrame, candidates: DataFrame, members: DataFrame, ranks: DataFrame) -> DataFrame:
    """(dt, uid, tag_rank, card_rank, item_rank, cid, aid): items reachable through top cards.

    A card that many users reach is a hot key of the last join, so the cards' items are
    broadcast after a size check, or stored first so that the join can split it.
    """
    uc = user_card_candidates(profile, candidates).select("dt", "uid", "tag_rank", "card_rank", "cid")
    items = card_top_items(members, ranks).select("dt", "cid", F.col("rank").alias("item_rank"), "aid")
    return uc.join(broadcast_if_small(items), ["dt", "cid"], "inner").select("dt", "uid", "tag_rank", "card_rank", "item_rank", "cid", "aid")


def recall_click_coverage(profile: DataFrame, candidates: DataFrame, samples: DataFrame) -> DataFrame:
    """(dt, clicks, reachable, hits, hit_rate): how many of the next day's clicks recall had proposed.

    ``reachable`` counts clicks of users with any candidate card on ``dt``, ``hits`` those on one
    of the user's candidates. Days with candidates whose next day has samples are listed, also
    if it has no clicks. A user has at most 30 candidates, so they are joined as one array.
    """
    eve = F.date_sub(F.to_date("dt"), 1).cast("string").alias("dt")
    proposed = user_card_candidates(profile, candidates).groupBy("dt", "uid").agg(F.collect_set("cid").alias("_cids"))
    clicks = accepted_samples(samples).where("label = 1").select(eve, "uid", "cid")
    counts = clicks.join(proposed, ["dt", "uid"], "left").groupBy("dt").agg(
        F.count(F.lit(1)).alias("clicks"), F.count("_cids").alias("reachable"),
        F.count_if(F.array_contains("_cids", F.col("cid"))).alias("hits"),
    )
    days = proposed.select("dt").distinct().join(samples.select(eve).distinct(), "dt")
    filled = days.join(counts, "dt", "left").fillna(0, ["clicks", "reachable", "hits"])
    return filled.withColumn("hit_rate", F.when(F.col("reachable") > 0, F.col("hits") / F.col("reachable")))


# ---------------------------------------------------------------- daily jobs


def _days(day_or_days) -> list[str]:
    return [day_or_days] if isinstance(day_or_days, str) else list(day_or_days)


def user_tag_recall_job(
    spark: SparkSession, profile: DataFrame, days, outbox_root: str, progress_root: str | None = None, store_root: str | None = None
) -> DataFrame:
    """Recall each user's top three style tags for one day (or a list of days) and upsert u2p messages.

    The ranked rows are stored first (``store_root/user_top_tags``, replacing those days)
    and the messages are built from the stored rows. Returns (dt, uid, value). The outbox
    is keyed by (dt, 'u2p', uid), so a rerun replaces rather than repeats a message.
    Several days run as one Spark job.
    """
    days = _days(days)
    rows = profile.where(F.col("dt").isin(days))
    ranked = R.user_top_tags(rows, TAGS_PER_USER, "style")
    if store_root:
        write_days(ranked, f"{store_root}/user_top_tags", days)
        ranked = read_stored(spark, f"{store_root}/user_top_tags", ranked.drop("dt").schema).where(F.col("dt").isin(days))
    msgs = user_tag_messages(ranked)
    merge_outbox(spark, outbox_root, msgs.select("dt", F.col("uid").alias("key"), "value"), "u2p", days)
    if progress_root:
        mark_done(spark, progress_root, "user_tag_recall", days)
    return msgs


def tag_card_recall_job(
    spark: SparkSession, candidates: DataFrame, days, outbox_root: str, progress_root: str | None = None, store_root: str | None = None
) -> DataFrame:
    """Recall each tag's ten best cards for one day (or a list of days) and upsert p2c messages.

    As :func:`user_tag_recall_job`: ranked rows stored first (``store_root/tag_top_cards``).
    """
    days = _days(days)
    rows = candidates.where(F.col("dt").isin(days))
    ranked = R.tag_top_cards(rows, CARDS_PER_TAG, "style")
    if store_root:
        write_days(ranked, f"{store_root}/tag_top_cards", days)
        ranked = read_stored(spark, f"{store_root}/tag_top_cards", ranked.drop("dt").schema).where(F.col("dt").isin(days))
    msgs = tag_card_messages(ranked)
    merge_outbox(spark, outbox_root, msgs.select("dt", F.col("profile").alias("key"), "value"), "p2c", days)
    if progress_root:
        mark_done(spark, progress_root, "tag_card_recall", days)
    return msgs


def card_item_recall_job(spark: SparkSession, members: DataFrame, ranks: DataFrame, days, out_root: str) -> DataFrame:
    """Recall each card's fifty best items and write them as JSON lines under ``out_root/dt=<day>``."""
    days = _days(days)
    m = members.where(F.col("dt").isin(days))
    r = ranks.where(F.col("dt").isin(days))
    recs = card_item_records(card_top_items(m, r))
    write_text_days(recs, out_root, days)
    return recs


# ---------------------------------------------------------------- queries over the tables


def valid_tag_signals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_tag_signals(read_table(spark, tables_dir, "user_tag_profile"))


def normalized_tag_signals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_tag_signals(read_table(spark, tables_dir, "user_tag_profile"))


def tag_affinity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_affinity(read_table(spark, tables_dir, "user_tag_profile"))


def user_top_tags_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_top_tags(read_table(spark, tables_dir, "user_tag_profile"))


def tag_top_cards_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_top_cards(read_table(spark, tables_dir, "tag_card_candidates"))


def card_item_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.card_item_pairs(read_table(spark, tables_dir, "card_members"), read_table(spark, tables_dir, "item_rank"))


def card_top_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_top_items(read_table(spark, tables_dir, "card_members"), read_table(spark, tables_dir, "item_rank"))


def user_card_candidates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_card_candidates(read_table(spark, tables_dir, "user_tag_profile"), read_table(spark, tables_dir, "tag_card_candidates"))


def user_item_candidates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_item_candidates(
        read_table(spark, tables_dir, "user_tag_profile"), read_table(spark, tables_dir, "tag_card_candidates"),
        read_table(spark, tables_dir, "card_members"), read_table(spark, tables_dir, "item_rank"),
    )


def recall_click_coverage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recall_click_coverage(*[read_table(spark, tables_dir, t) for t in ("user_tag_profile", "tag_card_candidates", "ctr_samples")])


def user_tag_recall_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user tag recall job for the latest day, publishing into the workspace outbox."""
    profile = read_table(spark, tables_dir, "user_tag_profile")
    day = latest_day(profile)
    ws = workspace(spark, tables_dir)
    user_tag_recall_job(spark, profile, day, f"{ws}/outbox", f"{ws}/progress", store_root=ws)
    return _stored_messages(spark, f"{ws}/outbox", day, "u2p", "uid")


def tag_card_recall_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag card recall job for the latest day, publishing into the workspace outbox."""
    cands = read_table(spark, tables_dir, "tag_card_candidates")
    day = latest_day(cands)
    ws = workspace(spark, tables_dir)
    tag_card_recall_job(spark, cands, day, f"{ws}/outbox", f"{ws}/progress", store_root=ws)
    return _stored_messages(spark, f"{ws}/outbox", day, "p2c", "profile")


def card_item_recall_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card item recall job for the latest day; returns what the written JSON lines hold."""
    members = read_table(spark, tables_dir, "card_members")
    day = latest_day(members)
    ws = workspace(spark, tables_dir)
    card_item_recall_job(spark, members, read_table(spark, tables_dir, "item_rank"), day, f"{ws}/card_items")
    lines = spark.read.text(f"{ws}/card_items/dt={day}")
    return lines.select(F.get_json_object("value", "$.cid").alias("cid"), "value")


def _stored_messages(spark: SparkSession, outbox_root: str, day: str, mtype: str, key_name: str) -> DataFrame:
    return read_outbox(spark, outbox_root).where((F.col("dt") == day) & (F.col("mtype") == mtype)).select(
        F.col("key").alias(key_name), "value"
    )
