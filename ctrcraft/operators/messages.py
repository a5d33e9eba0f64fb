"""Serving messages as (key, value) rows of compact JSON text.

Messages are assembled with built-in string and JSON functions: ids and tags are
escaped JSON strings, feature ids bare integers and scores bare numbers with
exactly four decimals, e.g. ``["style_2",1.0000]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrcraft.functions.text import entries, fixed4, json_string


def _pairs(arr: Column, id_field: str, score_field: str = "score") -> Column:
    return F.array_join(
        F.transform(arr, lambda e: F.concat(F.lit("["), json_string(e[id_field]), F.lit(","), fixed4(e[score_field]), F.lit("]"))),
        ",",
    )


def ranked_message(prefix: str, key_json_field: str, key: Column, list_field: str, arr: Column, id_field: str) -> Column:
    """``{<prefix>"<key_json_field>":<key>,"<list_field>":[[id,score],...]}``."""
    return F.concat(
        F.lit("{" + prefix + '"' + key_json_field + '":'), json_string(key),
        F.lit(',"' + list_field + '":['), _pairs(arr, id_field), F.lit("]}"),
    )


def _ranked_lists(ranked: DataFrame, keys: list[str], id_field: str) -> DataFrame:
    """Per key, the ranked (rank, id, score) rows as one array in rank order.

    The rows are at most n per key and, after the ranking window, already partitioned
    by the key, so this regroup adds no shuffle.
    """
    return ranked.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("rank", id_field, "score"))).alias("_top"))


def user_tag_messages(ranked: DataFrame) -> DataFrame:
    """(dt, uid, value): u2p messages from ranked rows (dt, uid, rank, tag, score)."""
    g = _ranked_lists(ranked, ["dt", "uid"], "tag")
    return g.select("dt", "uid", ranked_message('"mtype":"u2p",', "uid", F.col("uid"), "profile", F.col("_top"), "tag").alias("value"))


def tag_card_messages(ranked: DataFrame) -> DataFrame:
    """(dt, profile, value): p2c messages from ranked rows (dt, profile, rank, cid, score)."""
    g = _ranked_lists(ranked, ["dt", "profile"], "cid")
    return g.select("dt", "profile", ranked_message('"mtype":"p2c",', "profile", F.col("profile"), "cids", F.col("_top"), "cid").alias("value"))


def card_item_records(ranked: DataFrame) -> DataFrame:
    """(dt, cid, value): one JSON record per card from ranked rows (dt, cid, rank, aid, score)."""
    g = _ranked_lists(ranked, ["dt", "cid"], "aid")
    return g.select("dt", "cid", ranked_message("", "cid", F.col("cid"), "aids", F.col("_top"), "aid").alias("value"))


def feature_message(mtype: str, key_name: str, key: Column, cells: list[str]) -> Column:
    """``{"mtype":..,"<key_name>":<key>,"features":[ids...]}``: ids of the cells in column
    order and cell order; '-1' cells add nothing; no sorting or de-duplication."""
    ids = F.flatten(F.array(*[F.coalesce(F.filter(entries(F.col(c)), lambda e: e != "-1"), F.array().cast("array<string>")) for c in cells]))
    return F.concat(
        F.lit('{"mtype":"' + mtype + '","' + key_name + '":'), json_string(key),
        F.lit(',"features":['), F.array_join(ids, ","), F.lit("]}"),
    )


def entity_feature_messages(encoded: DataFrame, key: str, cells: list[str], keep: list[str] | None = None) -> DataFrame:
    """(keep..., key, value): c2f when the key column is ``cid``, u2f with the field ``uid`` for any other key."""
    mtype, field = ("c2f", "cid") if key == "cid" else ("u2f", "uid")
    return encoded.select(*(keep or []), key, feature_message(mtype, field, F.col(key), cells).alias("value"))
