"""Feature preparation over all days: list parsing, bucketing, quantile cuts, encoding, reports.

Each ``*_query(spark, tables_dir)`` runs over every day of its tables and
returns a lazy DataFrame. The per-key de-duplication rule is the same
everywhere: exact copies count once and a key with two differing rows on a day
is set aside (see ``entity_key_conflicts_query`` for the report of those keys).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.functions.text import DECIMAL_PATTERN, integer_or_null, numbered_entries, split_pair, stripped, weighted_entries
from ctrcraft.operators import discretize as D
from ctrcraft.operators.dedupe import conflicting_keys, single_rows
from ctrcraft.operators.encode import encode_cells, id_conflicts, latest_ids, token_list
from ctrcraft.operators.joins import broadcast_if_small
from ctrcraft.operators.ranks import approx_cuts
from ctrcraft.schema import CARD_COUNT_COLUMNS, CARD_FIXED_CUTS, CARD_TOKEN_COLUMNS, QUANTILE_BUCKETS, USER_LIST_COLUMNS, user_fixed_cuts
from ctrcraft.sources.tables import read_table

# ---------------------------------------------------------------- shared row sets


def card_rows(raw: DataFrame) -> DataFrame:
    """Distinct card rows, one per (dt, cid); cards with differing rows on a day are left out."""
    return single_rows(raw, ["dt", "cid"])


def profile_rows(profile: DataFrame) -> DataFrame:
    """Distinct profile rows, one per (dt, uid); users with differing rows on a day are left out."""
    return single_rows(profile, ["dt", "uid"])


def complete_rows(rows: DataFrame) -> DataFrame:
    """Rows whose ten list cells are all present (what list bucketing keeps)."""
    cond = F.lit(True)
    for c in USER_LIST_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def complete_profile_rows(profile: DataFrame) -> DataFrame:
    """Distinct, conflict-free profile rows whose ten list cells are all present."""
    return complete_rows(profile_rows(profile))


def read_allow_list(lines: DataFrame) -> DataFrame:
    """(id): distinct ids of allow-list lines; entries are trimmed, non-integers ignored."""
    ids = lines.select(F.explode(F.split(F.col("line"), ",")).alias("_e")).select(
        integer_or_null(stripped("_e")).alias("id")
    )
    return ids.where(F.col("id").isNotNull()).distinct()


# ---------------------------------------------------------------- queries


def weighted_list_entries_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of every user list: (dt, uid, column, position, name, value)."""
    rows = profile_rows(read_table(spark, tables_dir, "user_tag_profile"))
    stacked = rows.select(
        "dt", "uid",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), weighted_entries(F.col(c)).alias("e")) for c in USER_LIST_COLUMNS])).alias("_c"),
    )
    return stacked.select("dt", "uid", F.col("_c.column").alias("column"), F.explode("_c.e").alias("_e")).select(
        "dt", "uid", "column", F.col("_e.position").cast("int").alias("position"), F.col("_e.name").alias("name"), F.col("_e.value").alias("value")
    )


def card_bucket_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card counts bucketed by fixed cuts into ``<column>_<bucket>`` tokens, all days."""
    rows = card_rows(read_table(spark, tables_dir, "card_feature_raw"))
    return D.bucket_card_counts(rows, CARD_FIXED_CUTS, ["dt", "cid", *CARD_TOKEN_COLUMNS])


def user_bucket_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User lists bucketed by fixed cuts into sorted token sets, all days."""
    rows = complete_profile_rows(read_table(spark, tables_dir, "user_tag_profile"))
    return D.bucket_user_lists(rows, user_fixed_cuts(), ["dt", "uid"])


def cut_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dt, column, value): card count values and pooled user list values, per day."""
    cards = D.numeric_values_long(card_rows(read_table(spark, tables_dir, "card_feature_raw")), CARD_COUNT_COLUMNS)
    users = D.list_values_long(complete_profile_rows(read_table(spark, tables_dir, "user_tag_profile")), USER_LIST_COLUMNS)
    return cards.unionByName(users)


def quantile_cuts_exact_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dt, column, cuts): exact equal-frequency cuts, k = 5, equal cuts merged."""
    return D.cut_table(cut_values(spark, tables_dir), QUANTILE_BUCKETS)


def quantile_cuts_approx_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dt, column, j, cut): approximate cuts within a rank error of 1/10,000 of n."""
    return approx_cuts(cut_values(spark, tables_dir), ["dt", "column"], QUANTILE_BUCKETS)


def card_quantile_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card counts bucketed by each day's exact quantile cuts."""
    rows = card_rows(read_table(spark, tables_dir, "card_feature_raw"))
    cuts = D.cut_table(D.numeric_values_long(rows, CARD_COUNT_COLUMNS), QUANTILE_BUCKETS)
    return D.quantile_card_counts(rows, cuts, CARD_COUNT_COLUMNS, ["dt", "cid", *CARD_TOKEN_COLUMNS])


def user_quantile_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User lists bucketed by one pooled set of exact cuts per column and day."""
    rows = complete_profile_rows(read_table(spark, tables_dir, "user_tag_profile"))
    cuts = D.cut_table(D.list_values_long(rows, USER_LIST_COLUMNS), QUANTILE_BUCKETS)
    return D.quantile_user_lists(rows, cuts, USER_LIST_COLUMNS, ["dt", "uid"])


def dictionary_latest_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dt, feature, id): the largest id of each feature per day."""
    return latest_ids(read_table(spark, tables_dir, "feature_code"))


def dictionary_id_conflicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dt, feature, ids, used): features with several ids on a day and the one encoding uses."""
    return id_conflicts(read_table(spark, tables_dir, "feature_code"))


def allow_list_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id): the feature allow-list as a set of ids."""
    return read_allow_list(read_table(spark, tables_dir, "feature_allow_list"))


def _card_token_cells() -> dict[str, Column]:
    return {c: token_list(F.col(c)) for c in CARD_TOKEN_COLUMNS}


def encode_card_tokens_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card token cells replaced by their ids of the same day, all days."""
    rows = card_rows(read_table(spark, tables_dir, "card_feature_raw"))
    return encode_cells(rows, ["dt", "cid"], _card_token_cells(), read_table(spark, tables_dir, "feature_code"))


def encode_selected_card_tokens_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`encode_card_tokens_query`, keeping only ids on the allow-list."""
    rows = card_rows(read_table(spark, tables_dir, "card_feature_raw"))
    allow = read_allow_list(read_table(spark, tables_dir, "feature_allow_list"))
    return encode_cells(rows, ["dt", "cid"], _card_token_cells(), read_table(spark, tables_dir, "feature_code"), allow=allow)


def unknown_token_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dt, column, tokens, unknown, unknown_distinct) per day and card token column."""
    raw = read_table(spark, tables_dir, "card_feature_raw")
    rows = card_rows(raw)
    toks = rows.select(
        "dt",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), token_list(F.col(c)).alias("t")) for c in CARD_TOKEN_COLUMNS])).alias("_c"),
    ).select("dt", F.col("_c.column").alias("column"), F.explode("_c.t").alias("token"))
    dictionary = read_table(spark, tables_dir, "feature_code")
    known = latest_ids(dictionary).select("dt", F.col("feature").alias("token"), F.lit(True).alias("_known"))
    j = toks.join(broadcast_if_small(known, bound_by=dictionary), ["dt", "token"], "left")
    unknown = F.col("_known").isNull()
    counts = j.groupBy("dt", "column").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.sum(unknown.cast("bigint")).alias("unknown"),
        F.count_distinct(F.when(unknown, F.col("token"))).alias("unknown_distinct"),
    )
    grid = raw.select("dt").distinct().select("dt", F.explode(F.array(*[F.lit(c) for c in CARD_TOKEN_COLUMNS])).alias("column"))
    return grid.join(counts, ["dt", "column"], "left").select(
        "dt", "column",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tokens", "unknown", "unknown_distinct")],
    )


def entity_key_conflicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, dt, key, rows, copies): keys with two or more distinct rows on a day."""
    parts = []
    for source, key in (("card_feature_raw", "cid"), ("user_tag_profile", "uid"), ("tag_card_candidates", "style"), ("ctr_samples", "sample_id")):
        df = read_table(spark, tables_dir, source)
        c = conflicting_keys(df, ["dt", key])
        parts.append(c.select(F.lit(source).alias("source"), "dt", F.col(key).cast("string").alias("key"), "rows", "copies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _entry_reasons(cell: Column, source: str) -> Column:
    """array<struct<position, entry, reason>> of the malformed entries of a cell."""
    def reason(e):
        name, vtext = split_pair(e["entry"])
        r = (
            F.when(e["entry"].contains("-1"), F.lit("minus_one"))
            .when(vtext.isNull(), F.lit("no_colon"))
            .when(~vtext.rlike(DECIMAL_PATTERN), F.lit("bad_value"))
        )
        if source == "tag_card_candidates":
            r = r.when((vtext.try_cast("double") < 0) | (name == ""), F.lit("negative"))
        else:
            r = r.when(~name.contains("_"), F.lit("no_underscore"))
        return F.struct(e["position"].alias("position"), e["entry"].alias("entry"), r.alias("reason"))

    usable = F.when(cell.isNotNull() & (cell != "-1"), cell)
    return F.filter(F.transform(numbered_entries(usable), reason), lambda x: x["reason"].isNotNull())


def malformed_list_entries_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, dt, key, column, position, entry, reason) for entries dropped as malformed."""
    prof = profile_rows(read_table(spark, tables_dir, "user_tag_profile"))
    p = prof.select(
        "dt", F.col("uid").alias("key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _entry_reasons(F.col(c), "user_tag_profile").alias("bad")) for c in USER_LIST_COLUMNS])).alias("_c"),
    ).select(F.lit("user_tag_profile").alias("source"), "dt", "key", F.col("_c.column").alias("column"), F.explode("_c.bad").alias("_b"))
    cand = single_rows(read_table(spark, tables_dir, "tag_card_candidates"), ["dt", "style"])
    t = cand.select(
        F.lit("tag_card_candidates").alias("source"), "dt", F.col("style").alias("key"), F.lit("cid_score").alias("column"),
        F.explode(_entry_reasons(F.col("cid_score"), "tag_card_candidates")).alias("_b"),
    )
    return p.unionByName(t).select(
        "source", "dt", "key", "column", F.col("_b.position").cast("int").alias("position"), F.col("_b.entry").alias("entry"), F.col("_b.reason").alias("reason")
    )

