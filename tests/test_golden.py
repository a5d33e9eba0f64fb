"""Small worked examples for the operators, built in the test itself.

The rows below are made up for the tests; several are deliberately malformed.
"""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from ctrcraft.operators import discretize as D
from ctrcraft.operators import model as M
from ctrcraft.operators import recall as R
from ctrcraft.operators.dedupe import single_rows
from ctrcraft.operators.encode import encode_cells, token_list
from ctrcraft.operators.messages import card_item_records, entity_feature_messages, tag_card_messages, user_tag_messages
from ctrcraft.operators.ranks import exact_cuts, running_totals
from ctrcraft.operators.samples import id_set, libsvm_line, split_part
from ctrcraft.operators.selection import cap_per_class, chi_square


def test_list_bucketing_keeps_a_sorted_token_set(spark):
    df = spark.createDataFrame([("style_1:29,style_2:30,style_3:90,style_1:5",), ("-1",)], "c string")
    out = df.select(D.list_tokens(F.col("c"), F.array(*[F.lit(x) for x in (30.0, 60.0, 90.0)])).alias("t")).collect()
    assert out[0]["t"] == ["style_1_0", "style_2_1", "style_3_3"]
    assert out[1]["t"] == []


def test_scalar_bucketing_counts_cuts_at_or_below(spark):
    df = spark.createDataFrame([("9",), ("10",), ("100",), ("-1",), ("NaN",), (None,), ("",)], "v string")
    cuts = F.array(F.lit(10.0), F.lit(100.0))
    from ctrcraft.functions.text import decimal_or_null

    got = [r[0] for r in df.select(D.scalar_token("vvcnt", decimal_or_null(F.col("v")), cuts)).collect()]
    assert got == ["vvcnt_0", "vvcnt_1", "vvcnt_2", "vvcnt_0", None, None, None]


def test_exact_cuts_of_one_to_ten(spark):
    vals = spark.createDataFrame([("d", "c", float(i)) for i in range(1, 11)], "dt string, column string, value double")
    cuts = exact_cuts(vals, ["dt", "column"], 5).collect()[0]["cuts"]
    assert cuts == [2.0, 4.0, 6.0, 8.0]


def test_running_totals_match_a_plain_cumulative_sum(spark):
    rows = [("g%d" % (i % 3), i * 7 % 101, i % 5) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, k int, n int")
    out = running_totals(df, ["g"], ["k", "n"], F.col("k"), ["n"], rows_per_block=20).collect()
    small = running_totals(df, ["g"], ["k", "n"], F.col("k"), ["n"]).collect()
    assert sorted(tuple(r) for r in small) == sorted(tuple(r) for r in out)
    expect = {}
    for g in {r[0] for r in rows}:
        acc = 0
        for r in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])):
            acc += r[2]
            expect.setdefault((g, r[1], r[2]), []).append(acc)
    got = {}
    for r in out:
        got.setdefault((r["g"], r["k"], r["n"]), []).append(r["n_upto"])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expect.items()}


def test_encoding_drops_unknown_and_minus_one_tokens(spark):
    rows = spark.createDataFrame([("d", "u1", "style_2_1,zzz,style_1_0", "top-10", "vvcnt_1", None)], "dt string, uid string, a string, b string, c string, e string")
    dic = spark.createDataFrame([("d", "style_1_0", 0), ("d", "style_2_1", 4), ("d", "top-10", 7), ("d", "vvcnt_1", 9)], "dt string, feature string, id bigint")
    cells = {c: token_list(F.col(c)) for c in "abce"}
    out = encode_cells(rows, ["dt", "uid"], cells, dic).collect()[0]
    assert (out["a"], out["b"], out["c"], out["e"]) == ("4,0", "-1", "9", "-1")
    allow = spark.createDataFrame([(i,) for i in range(1, 7)], "id bigint")
    sel = encode_cells(rows, ["dt", "uid"], cells, dic, allow=allow).collect()[0]
    assert (sel["a"], sel["b"], sel["c"]) == ("4", "-1", "-1")
    msg = entity_feature_messages(spark.createDataFrame([("u1", "4,0", "-1", "9")], "uid string, a string, b string, c string"), "uid", ["a", "b", "c"]).collect()[0]
    assert msg["value"] == '{"mtype":"u2f","uid":"u1","features":[4,0,9]}'


def test_libsvm_line_shifts_ids_and_keeps_trailing_space(spark):
    df = spark.createDataFrame([(1, "4,0", "-1", "9"), (0, "-1", None, "-1")], "label int, x string, y string, z string")
    lines = [r[0] for r in df.select(libsvm_line(F.col("label"), id_set(["x", "y", "z"]))).collect()]
    assert lines == ["1 1:1 5:1 10:1", "0 "]


def test_user_tag_example(spark):
    p = spark.createDataFrame(
        [("d", "u1", "style_1:10,style_2:5,style_3:20,style_4:2", "style_1:100,style_2:400,style_3:0,style_5:800")],
        "dt string, uid string, style_clicks string, style_atimes string",
    )
    ranked = R.user_top_tags(p)
    assert [(r["rank"], r["tag"], r["score"]) for r in ranked.orderBy("rank").collect()] == [(1, "style_2", 1.0), (2, "style_1", 0.8333)]
    msg = user_tag_messages(ranked).collect()[0]["value"]
    assert msg == '{"mtype":"u2p","uid":"u1","profile":[["style_2",1.0000],["style_1",0.8333]]}'


def test_repeated_tag_last_entry_wins_and_zero_time_is_dropped(spark):
    p = spark.createDataFrame(
        [("d", "u1", "style_1:10,style_1:4,style_x:n/a,style9:3", "style_1:0,style_1:8,style_2:0.0")],
        "dt string, uid string, style_clicks string, style_atimes string",
    )
    norms = {(r["side"], r["tag"]): r["norm"] for r in R.normalized_signals(R.signal_rows(R.profile_rows(p))).collect()}
    assert norms == {("clicks", "1"): 0.4, ("atimes", "1"): 1.0, ("atimes", "2"): 0.0}


def test_conflicting_keys_are_set_aside(spark):
    df = spark.createDataFrame([("d", "u1", "a"), ("d", "u1", "a"), ("d", "u2", "a"), ("d", "u2", "b"), ("d", "u3", None)], "dt string, k string, v string")
    assert sorted(r["k"] for r in single_rows(df, ["dt", "k"]).collect()) == ["u1", "u3"]


def test_tag_card_example(spark):
    c = spark.createDataFrame([("d", "7", "c9:4,c2:1,c3:32,c1:4,:5,c8,c7:-2")], "dt string, style string, cid_score string")
    top = R.tag_top_cards(c)
    assert [(r["cid"], r["score"]) for r in top.orderBy("rank").collect()] == [("c2", 1.0), ("c9", 0.25), ("c1", 0.25), ("c3", 0.0313)]
    assert tag_card_messages(top).collect()[0]["value"] == '{"mtype":"p2c","profile":"style_7","cids":[["c2",1.0000],["c9",0.2500],["c1",0.2500],["c3",0.0313]]}'


def test_card_item_example(spark):
    m = spark.createDataFrame([("d", "c1", "a1"), ("d", "c1", "a1"), ("d", "c1", "a2"), ("d", "c1", "a3")], "dt string, cid string, aid string")
    r = spark.createDataFrame([("d", "a1", "10"), ("d", "a2", " 3"), ("d", "a3", "top")], "dt string, aid string, sorting string")
    top = R.card_top_items(R.card_item_pairs(m, r))
    assert card_item_records(top).collect()[0]["value"] == '{"cid":"c1","aids":[["a2",1.0000],["a1",0.3000]]}'


def test_one_binary_feature_fit_and_metrics(spark):
    labels = [(0, 1), (0, 0), (0, 0), (0, 0), (1, 1), (1, 1), (1, 1), (1, 0)]
    df = spark.createDataFrame([(i, y, [1] if x else []) for i, (x, y) in enumerate(labels)], "sample_id bigint, label int, ids array<bigint>")
    df = df.withColumn("dt", F.lit("d"))
    assert chi_square(df, ["dt"]).collect()[0]["statistic"] == pytest.approx(2.0)
    vec = M.vectorize(df, 2)
    model = M.fit_logistic(vec)
    assert model.coefficients[1] == pytest.approx(math.log(9), abs=1e-4)
    assert model.intercept == pytest.approx(-math.log(3), abs=1e-4)
    hist = model.summary.objectiveHistory
    assert hist[0] == pytest.approx(math.log(2), abs=1e-6)
    assert hist[-1] == pytest.approx(0.5623, abs=1e-4)
    scored = M.predictions(model, vec, ["sample_id", "label"])
    probs = sorted({round(r["probability"], 6) for r in scored.collect()})
    assert probs == [0.25, 0.75]
    fixed = scored.withColumn("probability", F.round("probability", 6))
    areas = M.area_metrics(fixed).collect()[0]
    assert areas["auc_roc"] == pytest.approx(0.75)
    assert areas["auc_pr"] == pytest.approx(0.71875)
    rec = json.loads(M.model_record(model))
    assert rec["type"] == 1 and len(rec["values"]) == 2


def test_split_and_class_cap_are_stable(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(50)], "sample_id bigint, label int")
    parts = df.select(split_part(F.col("sample_id")).alias("p")).groupBy("p").count().collect()
    assert {r["p"] for r in parts} <= {"train", "test"}
    capped = cap_per_class(df, 7).collect()
    assert sorted(r["label"] for r in capped) == [0] * 7 + [1] * 7
    import hashlib

    for lab in (0, 1):
        ids = sorted((hashlib.md5(f"42:{i}".encode()).hexdigest(), i) for i in range(50) if i % 2 == lab)[:7]
        assert {i for _, i in ids} == {r["sample_id"] for r in capped if r["label"] == lab}


def test_spec_driven_bucketing_matches_the_column_operators(spark):
    # made-up entity rows for the test, one of them with junk values
    df = spark.createDataFrame(
        [("d", "c1", "9", "style_1:29,style_2:30"), ("d", "c2", "100", "style_3:90,x:n/a"), ("d", "c3", "NaN", "-1")],
        "dt string, cid string, vvcnt string, style_clicks string",
    )
    fixed = D.bucket_columns(df, {"vvcnt": ("number", [10.0, 100.0]), "style_clicks": ("list", [30.0, 60.0, 90.0])})
    assert fixed.columns == ["dt", "cid", "vvcnt_bucketed", "style_clicks_bucketed"]
    got = {r["cid"]: (r["vvcnt_bucketed"], r["style_clicks_bucketed"]) for r in fixed.collect()}
    assert got == {"c1": ("vvcnt_0", ["style_1_0", "style_2_1"]), "c2": ("vvcnt_2", ["style_3_3"]), "c3": (None, [])}
    q = D.quantile_columns(df, {"vvcnt": ("number", 5), "style_clicks": ("list", 5)})
    assert q.columns == ["dt", "cid", "vvcnt_bucketed", "style_clicks_bucketed"]
    assert {r["cid"]: r["vvcnt_bucketed"] for r in q.collect()} == {"c1": "vvcnt_1", "c2": "vvcnt_2", "c3": None}
    ex = D.explode_weighted(df, "cid", "style_clicks").where("cid = 'c2'").collect()
    assert [(r["name"], r["value"]) for r in ex] == [("style_3", 90.0), ("x", None)]
    toks = D.collect_tokens(spark.createDataFrame([("u", "b"), ("u", "a"), ("u", "b")], "k string, t string"), "k", "t").collect()
    assert toks[0]["t"] == "a,b"


def test_generic_entity_job_reproduces_the_card_job(spark, sf0001):
    import tempfile

    from ctrcraft.plans import encode_jobs
    from ctrcraft.sources.tables import read_table, scan_sql

    raw = read_table(spark, sf0001, "card_feature_raw")
    dic = read_table(spark, sf0001, "feature_code")
    raw.createOrReplaceTempView("cards_for_test")
    entities = scan_sql(spark, "SELECT * FROM cards_for_test")
    spec = {c: ("number", 5) for c in ["displaycnt", "vvcnt", "vvsec", "funclickcnt", "conclickcnt"]}
    day = "2026-10-05"
    generic = encode_jobs.encode_entity_job(
        spark, entities, "cid", day, dic, tempfile.mkdtemp(prefix="run-", dir="/tmp"), spec, quantile=True, table="cards"
    )
    card = encode_jobs.card_feature_encode_job(spark, raw, dic, day, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert generic.columns == card.columns
    assert sorted(tuple(r) for r in generic.collect()) == sorted(tuple(r) for r in card.collect())
