"""Stored days, the delivery log and value edges."""

from __future__ import annotations

import tempfile

from ctrcraft.operators.model import binned_roc_area
from ctrcraft.operators.recall import usable_ranks
from ctrcraft.plans.features import read_allow_list
from ctrcraft.plans.publish import publish_outbox
from ctrcraft.sinks.store import merge_outbox, write_days


def test_a_redone_day_without_rows_is_emptied(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([("2026-10-01", 1), ("2026-10-02", 2)], "dt string, x int")
    write_days(rows, root, ["2026-10-01", "2026-10-02"])
    write_days(rows.where("false"), root, ["2026-10-01"])
    assert [r["x"] for r in spark.read.parquet(root).collect()] == [2]


def test_later_types_and_changed_messages_are_delivered(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = "2026-10-01"
    message = lambda key, value: spark.createDataFrame([(day, key, value)], "dt string, key string, value string")
    sent = lambda: sorted(r["value"] for r in spark.read.text(f"{root}/spool").select("value").collect())
    deliver = lambda: publish_outbox(spark, f"{root}/outbox", f"{root}/spool", f"{root}/progress").collect()
    merge_outbox(spark, f"{root}/outbox", message("u1", "a"), "u2p", [day])
    deliver()
    merge_outbox(spark, f"{root}/outbox", message("c1", "b"), "c2f", [day])
    deliver()
    assert sent() == ["a", "b"]
    merge_outbox(spark, f"{root}/outbox", message("u1", "c"), "u2p", [day])
    deliver()
    log = deliver()
    assert sent() == ["a", "b", "c"]
    assert {(r["mtype"], r["messages"]) for r in log} == {("u2p", 1), ("c2f", 1)}


def test_a_message_changed_back_is_delivered_again(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = "2026-10-01"
    for value in ("a", "b", "a", "a"):
        message = spark.createDataFrame([(day, "u1", value)], "dt string, key string, value string")
        merge_outbox(spark, f"{root}/outbox", message, "u2p", [day])
        publish_outbox(spark, f"{root}/outbox", f"{root}/spool", f"{root}/progress")
    assert sorted(r["value"] for r in spark.read.text(f"{root}/spool").select("value").collect()) == ["a", "a", "b"]


def test_white_space_and_large_ranks(spark):
    lines = spark.createDataFrame([("1,\t2 ,3",)], "line string")
    assert sorted(r["id"] for r in read_allow_list(lines).collect()) == [1, 2, 3]
    ranks = spark.createDataFrame([("d", "a", "\t9007199254740993"), ("d", "b", "812.7")], "dt string, aid string, sorting string")
    assert {r["sorting"] for r in usable_ranks(ranks).collect()} == {9007199254740993, 812}


def test_binned_area_of_one_class_is_null(spark):
    scored = spark.createDataFrame([(0.2, 1), (0.7, 1)], "probability double, label int")
    assert binned_roc_area(scored).first()["auc_roc"] is None
