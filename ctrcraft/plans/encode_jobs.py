"""Daily encoding jobs: bucket, dictionary-encode, store the day and publish feature messages.

A job runs one day or a list of days in one Spark job per output. For each day
it quarantines keys with conflicting rows, fits and stores the cut points it
uses, stores the encoded rows as that day's partition (replacing the whole day,
even when empty) and, after the table, upserts the feature messages into the
outbox. Completion is recorded per day, so a backfill can stop anywhere and be
restarted: finished days are skipped and unfinished ones are redone whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ctrcraft.operators import discretize as D
from ctrcraft.operators.dedupe import conflicts_of, key_versions, kept_rows
from ctrcraft.operators.encode import drop_empty, encode_cells, token_list
from ctrcraft.operators.messages import entity_feature_messages
from ctrcraft.plans.features import card_rows, complete_profile_rows, complete_rows, read_allow_list
from ctrcraft.schema import CARD_COUNT_COLUMNS, CARD_TOKEN_COLUMNS, QUANTILE_BUCKETS, USER_LIST_COLUMNS, user_fixed_cuts
from ctrcraft.sinks.store import done_days, mark_done, merge_outbox, read_stored, write_days
from ctrcraft.sources.tables import days as all_days
from ctrcraft.sources.tables import latest_day, read_table
from ctrcraft.sources.workspace import materialize, workspace
from ctrcraft.sources.workspace import stored as as_stored

log = logging.getLogger(__name__)

CARD_CELLS = CARD_TOKEN_COLUMNS + [f"{c}_bucketed" for c in CARD_COUNT_COLUMNS]
USER_CELLS = [f"{c}_bucketed" for c in USER_LIST_COLUMNS]
CUTS_SCHEMA = "column string, cuts array<double>"


def _days(d) -> list[str]:
    return [d] if isinstance(d, str) else list(d)


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def _single_token(c: str) -> Column:
    """A bucketed scalar token as a one-element token list (empty when missing)."""
    return token_list(F.col(c))


# ---------------------------------------------------------------- cards


def fit_card_cuts(spark: SparkSession, rows: DataFrame, days: list[str], cuts_root: str, k: int = QUANTILE_BUCKETS) -> DataFrame:
    """Fit exact k-quantile cuts per (dt, column) of the card counts and store them per day."""
    cuts = D.cut_table(D.numeric_values_long(rows, CARD_COUNT_COLUMNS), k)
    write_days(cuts, cuts_root, days)
    return read_stored(spark, cuts_root, _schema(spark, CUTS_SCHEMA)).where(F.col("dt").isin(days))


def encode_cards(rows: DataFrame, cuts: DataFrame, dictionary: DataFrame, allow: DataFrame | None = None, cut_day: str = "dt") -> DataFrame:
    """Quantile-bucket the counts and encode all nine card cells; rows with only '-1' cells dropped."""
    bucketed = D.quantile_card_counts(rows, cuts, CARD_COUNT_COLUMNS, ["dt", "cid", *CARD_TOKEN_COLUMNS], cut_day)
    cells = {c: token_list(F.col(c)) for c in CARD_TOKEN_COLUMNS}
    cells.update({f"{c}_bucketed": _single_token(f"{c}_bucketed") for c in CARD_COUNT_COLUMNS})
    return drop_empty(encode_cells(bucketed, ["dt", "cid"], cells, dictionary, allow=allow), CARD_CELLS)


def card_feature_encode_job(
    spark: SparkSession, raw: DataFrame, dictionary: DataFrame, days, root: str,
    allow: DataFrame | None = None, publish: bool = True, table: str = "card_features",
) -> DataFrame:
    """Encode the cards of one day (or several) with that day's quantile cuts and dictionary.

    Stores, in order: the quarantine of conflicting cids (``root/quarantine/cards``), the
    cuts (``root/cuts/cards``), the encoded rows (``root/<table>``) and, when ``publish``,
    the c2f messages (``root/outbox``), built from the stored rows. Returns the stored rows
    of those days (cid, cells..., dt).
    """
    days = _days(days)
    raw_days = raw.where(F.col("dt").isin(days))
    # One versions table feeds the quarantine, the cut fit and the encoding.
    versions = as_stored(key_versions(raw_days, ["dt", "cid"]))
    write_days(conflicts_of(versions, ["dt", "cid"]), f"{root}/quarantine/cards", days)
    rows = kept_rows(versions, ["dt", "cid"])
    cuts = fit_card_cuts(spark, rows, days, f"{root}/cuts/cards")
    encoded = encode_cards(rows, cuts, dictionary.where(F.col("dt").isin(days)), allow)
    write_days(encoded.select("dt", "cid", *CARD_CELLS), f"{root}/{table}", days)
    stored = read_stored(spark, f"{root}/{table}", encoded.select("cid", *CARD_CELLS).schema).where(F.col("dt").isin(days))
    if publish:
        msgs = entity_feature_messages(stored, "cid", CARD_CELLS, keep=["dt"])
        merge_outbox(spark, f"{root}/outbox", msgs.select("dt", F.col("cid").alias("key"), "value"), "c2f", days, whole_days=True)
    return stored


def card_selected_encode_job(spark: SparkSession, raw: DataFrame, dictionary: DataFrame, lines: DataFrame, days, root: str) -> DataFrame:
    """As :func:`card_feature_encode_job`, keeping only allow-listed ids; stored without publishing."""
    allow = materialize(read_allow_list(lines))
    size = allow.count()
    log.info("allow-list holds %d ids", size)
    spark.createDataFrame([(size,)], "ids bigint").write.mode("overwrite").parquet(f"{root}/allow_list_size")
    return card_feature_encode_job(spark, raw, dictionary, days, root, allow=allow, publish=False, table="card_features_selected")


def card_encode_stored_cuts(spark: SparkSession, raw: DataFrame, dictionary: DataFrame, fit_day: str, day: str, root: str) -> DataFrame:
    """Encode the cards of ``day`` with the cuts stored for ``fit_day``.

    The cuts are read from the stored cut table (fitted and stored first if that day
    has none yet), so a token keeps its meaning across days. A column with no cuts on
    ``fit_day`` puts every present value in bucket 0.
    """
    cuts_root = f"{root}/cuts/cards"
    stored_cuts = read_stored(spark, cuts_root, _schema(spark, CUTS_SCHEMA)).where(F.col("dt") == fit_day)
    if stored_cuts.limit(1).count() == 0:
        fit_card_cuts(spark, card_rows(raw.where(F.col("dt") == fit_day)), [fit_day], cuts_root)
        stored_cuts = read_stored(spark, cuts_root, _schema(spark, CUTS_SCHEMA)).where(F.col("dt") == fit_day)
    raw_day = raw.where(F.col("dt") == day)
    rows = card_rows(raw_day).withColumn("_cut_day", F.lit(fit_day))
    encoded = encode_cards(rows, stored_cuts, dictionary.where(F.col("dt") == day), cut_day="_cut_day")
    write_days(encoded.select("dt", "cid", *CARD_CELLS), f"{root}/card_features_stored_cuts", [day])
    return read_stored(spark, f"{root}/card_features_stored_cuts", encoded.select("cid", *CARD_CELLS).schema).where(F.col("dt") == day)


def card_encode_backfill(spark: SparkSession, raw: DataFrame, dictionary: DataFrame, root: str, only_days: list[str] | None = None) -> DataFrame:
    """Run the card encoding day by day for those not yet finished; returns the whole stored table."""
    finished = done_days(spark, f"{root}/progress", "card_encode")
    wanted = only_days if only_days is not None else all_days(raw)
    for day in wanted:
        if day not in finished:
            card_feature_encode_job(spark, raw, dictionary, day, root)
            mark_done(spark, f"{root}/progress", "card_encode", day)
    schema = _schema(spark, ", ".join(["cid string"] + [f"{c} string" for c in CARD_CELLS]))
    return read_stored(spark, f"{root}/card_features", schema)


# ---------------------------------------------------------------- users


def user_tokens(rows: DataFrame, cuts: DataFrame | None) -> DataFrame:
    """(dt, uid, <col>_bucketed token sets): fixed cuts when ``cuts`` is None, else per-day cuts."""
    if cuts is None:
        return D.bucket_user_lists(rows, user_fixed_cuts(), ["dt", "uid"])
    return D.quantile_user_lists(rows, cuts, USER_LIST_COLUMNS, ["dt", "uid"])


def encode_users(tokens: DataFrame, dictionary: DataFrame, allow: DataFrame | None = None) -> DataFrame:
    cells = {c: F.col(c) for c in USER_CELLS}
    return drop_empty(encode_cells(tokens, ["dt", "uid"], cells, dictionary, allow=allow), USER_CELLS)


def user_feature_encode_job(
    spark: SparkSession, profile: DataFrame, dictionary: DataFrame, days, root: str,
    quantile: bool = False, allow: DataFrame | None = None, publish: bool = True, table: str = "user_features",
) -> DataFrame:
    """Encode the user lists of one day (or several): fixed cuts, or that day's pooled quantile cuts.

    Stores the quarantine of conflicting uids, the cuts when fitted, the encoded rows and,
    when ``publish``, the u2f messages built from the stored rows. Returns the stored rows.
    """
    days = _days(days)
    prof_days = profile.where(F.col("dt").isin(days))
    # One versions table feeds the quarantine, the cut fit and the bucketing.
    versions = as_stored(key_versions(prof_days, ["dt", "uid"]))
    write_days(conflicts_of(versions, ["dt", "uid"]), f"{root}/quarantine/users", days)
    rows = complete_rows(kept_rows(versions, ["dt", "uid"]))
    cuts = None
    if quantile:
        fitted = D.cut_table(D.list_values_long(rows, USER_LIST_COLUMNS), QUANTILE_BUCKETS)
        write_days(fitted, f"{root}/cuts/users", days)
        cuts = read_stored(spark, f"{root}/cuts/users", _schema(spark, CUTS_SCHEMA)).where(F.col("dt").isin(days))
    encoded = encode_users(user_tokens(rows, cuts), dictionary.where(F.col("dt").isin(days)), allow)
    write_days(encoded.select("dt", "uid", *USER_CELLS), f"{root}/{table}", days)
    stored = read_stored(spark, f"{root}/{table}", encoded.select("uid", *USER_CELLS).schema).where(F.col("dt").isin(days))
    if publish:
        msgs = entity_feature_messages(stored, "uid", USER_CELLS, keep=["dt"])
        merge_outbox(spark, f"{root}/outbox", msgs.select("dt", F.col("uid").alias("key"), "value"), "u2f", days, whole_days=True)
    return stored


def user_selected_encode_job(spark: SparkSession, profile: DataFrame, dictionary: DataFrame, lines: DataFrame, days, root: str) -> DataFrame:
    """As :func:`user_feature_encode_job` with fixed cuts, keeping only allow-listed ids; not published."""
    allow = materialize(read_allow_list(lines))
    log.info("allow-list holds %d ids", allow.count())
    return user_feature_encode_job(spark, profile, dictionary, days, root, allow=allow, publish=False, table="user_features_selected")


# ---------------------------------------------------------------- queries (latest day)


def _card_inputs(spark: SparkSession, tables_dir: str):
    raw = read_table(spark, tables_dir, "card_feature_raw")
    return raw, read_table(spark, tables_dir, "feature_code"), latest_day(raw)


def _user_inputs(spark: SparkSession, tables_dir: str):
    prof = read_table(spark, tables_dir, "user_tag_profile")
    return prof, read_table(spark, tables_dir, "feature_code"), latest_day(prof)


def card_feature_encode_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, dic, day = _card_inputs(spark, tables_dir)
    return card_feature_encode_job(spark, raw, dic, day, workspace(spark, tables_dir)).drop("dt")


def card_selected_encode_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, dic, day = _card_inputs(spark, tables_dir)
    lines = read_table(spark, tables_dir, "feature_allow_list")
    return card_selected_encode_job(spark, raw, dic, lines, day, workspace(spark, tables_dir)).drop("dt")


def card_encode_stored_cuts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards of the latest day encoded with the cuts stored for the earliest day."""
    raw, dic, day = _card_inputs(spark, tables_dir)
    first = raw.agg(F.min("dt").alias("d")).first()["d"]
    return card_encode_stored_cuts(spark, raw, dic, first, day, workspace(spark, tables_dir)).drop("dt")


def user_feature_encode_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof, dic, day = _user_inputs(spark, tables_dir)
    return user_feature_encode_job(spark, prof, dic, day, workspace(spark, tables_dir)).drop("dt")


def user_quantile_encode_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof, dic, day = _user_inputs(spark, tables_dir)
    return user_feature_encode_job(spark, prof, dic, day, workspace(spark, tables_dir), quantile=True, table="user_features_quantile").drop("dt")


def user_selected_encode_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof, dic, day = _user_inputs(spark, tables_dir)
    lines = read_table(spark, tables_dir, "feature_allow_list")
    return user_selected_encode_job(spark, prof, dic, lines, day, workspace(spark, tables_dir)).drop("dt")


def card_feature_messages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cid, value): c2f messages of the latest day's encoded cards (computed, not stored)."""
    raw, dic, day = _card_inputs(spark, tables_dir)
    rows = card_rows(raw.where(F.col("dt") == day))
    cuts = D.cut_table(D.numeric_values_long(rows, CARD_COUNT_COLUMNS), QUANTILE_BUCKETS)
    return entity_feature_messages(encode_cards(rows, cuts, dic.where(F.col("dt") == day)), "cid", CARD_CELLS)


def user_feature_messages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(uid, value): u2f messages of the latest day's encoded users (computed, not stored)."""
    prof, dic, day = _user_inputs(spark, tables_dir)
    rows = complete_profile_rows(prof.where(F.col("dt") == day))
    return entity_feature_messages(encode_users(user_tokens(rows, None), dic.where(F.col("dt") == day)), "uid", USER_CELLS)


# ---------------------------------------------------------------- any entity table


def encode_entity_job(
    spark: SparkSession, entities: DataFrame, key: str, day: str, dictionary: DataFrame, root: str,
    spec: dict[str, tuple], quantile: bool = False, allow: DataFrame | None = None, publish: bool = True,
    table: str = "entity_features",
) -> DataFrame:
    """Encode one day of any entity table: a key column, bucketed columns and token columns.

    ``entities`` may come from any query (see ``sources.tables.scan_sql``); without a
    ``dt`` column all its rows belong to ``day``. ``spec`` maps columns to
    (kind, cuts) for fixed cuts, or to (kind, buckets) with ``quantile=True``; kind is
    'number' or 'list'. Every other column is a comma-separated token list. Rows of a
    key with differing rows are quarantined, and rows with a null list are left out; the encoded rows (key, token columns,
    ``<col>_bucketed`` in spec order) replace the day in ``root/<table>``; with
    ``publish`` the c2f (key ``cid``) or u2f messages then replace that day's messages.
    """
    rows_day = entities.where(F.col("dt") == day) if "dt" in entities.columns else entities.withColumn("dt", F.lit(day))
    versions = as_stored(key_versions(rows_day, ["dt", key]))
    write_days(conflicts_of(versions, ["dt", key]), f"{root}/quarantine/{table}", [day])
    rows = kept_rows(versions, ["dt", key]).dropna(subset=[c for c, (kind, _) in spec.items() if kind == "list"] or [key])
    bucketed = D.quantile_columns(rows, spec) if quantile else D.bucket_columns(rows, spec)
    tokens = [c for c in rows.columns if c not in spec and c not in ("dt", key)]
    cells: dict[str, Column] = {c: token_list(F.col(c)) for c in tokens}
    for c, (kind, _) in spec.items():
        cells[f"{c}_bucketed"] = F.col(f"{c}_bucketed") if kind == "list" else token_list(F.col(f"{c}_bucketed"))
    names = list(cells)
    encoded = drop_empty(encode_cells(bucketed, ["dt", key], cells, dictionary.where(F.col("dt") == day), allow=allow), names)
    write_days(encoded.select("dt", key, *names), f"{root}/{table}", [day])
    stored = read_stored(spark, f"{root}/{table}", encoded.select(key, *names).schema).where(F.col("dt") == day)
    if publish:
        msgs = entity_feature_messages(stored, key, names, keep=["dt"])
        mtype = "c2f" if key == "cid" else "u2f"
        merge_outbox(spark, f"{root}/outbox", msgs.select("dt", F.col(key).alias("key"), "value"), mtype, [day], whole_days=True)
    return stored


# Per user: the types of the cards clicked that day, the style list and the number of samples.
USER_ACTIVITY = """
SELECT p.uid, t.typeid, p.style_clicks, CAST(n.samples AS STRING) AS displaycnt
FROM {profile} p
LEFT JOIN (
  SELECT uid, array_join(array_sort(collect_set(token)), ',') AS typeid
  FROM (SELECT DISTINCT uid, cid FROM {samples} WHERE dt = {day} AND label = 1)
  JOIN (SELECT DISTINCT cid, explode(split(typeid, ',')) AS token FROM {cards} WHERE dt = {day}) USING (cid)
  GROUP BY uid
) t ON p.uid = t.uid
LEFT JOIN (SELECT uid, count(DISTINCT sample_id) AS samples FROM {samples} WHERE dt = {day} GROUP BY uid) n ON p.uid = n.uid
WHERE p.dt = {day}
"""
USER_ACTIVITY_SPEC = {"style_clicks": ("list", [30.0, 60.0, 90.0]), "displaycnt": ("number", [2.0, 5.0])}


def entity_query_encode_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of the latest day with their activity, encoded from the result of a SQL query."""
    prof, dic, day = _user_inputs(spark, tables_dir)
    samples, cards = (read_table(spark, tables_dir, t) for t in ("ctr_samples", "card_feature_raw"))
    entities = spark.sql(USER_ACTIVITY, profile=prof, samples=samples, cards=cards, day=day)
    root = f"{workspace(spark, tables_dir)}/user_activity"
    return encode_entity_job(spark, entities, "uid", day, dic, root, USER_ACTIVITY_SPEC).drop("dt")
