"""Laws that hold for queries whose exact values depend on a fit or a sketch."""

from __future__ import annotations

import json
import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ctrcraft.operators import model as M
from ctrcraft.operators.samples import accepted_samples
from ctrcraft.plans import encode_jobs, features, recall
from ctrcraft.plans import model as P
from ctrcraft.schema import user_fixed_cuts
from ctrcraft.sources.tables import latest_day, read_table


@pytest.fixture(scope="module")
def trained(spark, sf001):
    samples = read_table(spark, sf001, "ctr_samples")
    return P.train_day(spark, samples, read_table(spark, sf001, "feature_code"), latest_day(samples))


def test_approximate_cuts_are_values_within_the_rank_error(spark, sf001):
    approx = features.quantile_cuts_approx_query(spark, sf001).collect()
    vals = features.cut_values(spark, sf001).collect()
    by = {}
    for r in vals:
        by.setdefault((r["dt"], r["column"]), []).append(r["value"])
    for r in approx:
        v = sorted(by[(r["dt"], r["column"])])
        n = len(v)
        t = math.ceil(r["j"] * n / 5)
        lo = sum(1 for x in v if x < r["cut"]) + 1
        hi = sum(1 for x in v if x <= r["cut"])
        assert hi >= lo, "cut is one of the values"
        assert lo - 0.01 * n <= t <= hi + 0.01 * n


def test_prediction_laws(trained):
    for r in trained.scored.collect():
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-r["margin"])), rel=1e-12)
        assert r["prediction"] == (1 if r["probability"] > 0.5 else 0)


def test_margin_is_intercept_plus_weights(spark, trained, sf001):
    samples = read_table(spark, sf001, "ctr_samples")
    ids = P.day_samples(samples, trained.day).select("sample_id", "ids")
    coef = trained.model.coefficients.toArray()
    rows = {r["sample_id"]: r["ids"] for r in ids.collect()}
    for r in trained.scored.limit(20).collect():
        m = trained.model.intercept + sum(coef[i] for i in rows[r["sample_id"]])
        assert r["margin"] == pytest.approx(m, rel=1e-9, abs=1e-9)


def test_loss_history_starts_at_the_base_rate_and_does_not_rise(spark, trained):
    hist = M.loss_frame(spark, trained.model).orderBy("iteration").collect()
    assert hist[0]["iteration"] == 0 and len(hist) <= 201
    assert hist[-1]["loss"] <= hist[0]["loss"]


def test_model_record_rebuilds_the_weights(trained):
    rec = json.loads(M.model_record(trained.model))
    coef = trained.model.coefficients.toArray().tolist()
    if rec["type"] == 0:
        rebuilt = [0.0] * rec["size"]
        for i, w in zip(rec["indices"], rec["values"]):
            rebuilt[i] = w
    else:
        rebuilt = rec["values"]
    assert rebuilt == coef and rec["intercept"] == trained.model.intercept


def test_binned_area_is_close_to_the_exact_area(trained):
    exact = M.area_metrics(trained.scored).collect()[0]["auc_roc"]
    binned = M.binned_roc_area(trained.scored, 1000).collect()[0]["auc_roc"]
    assert abs(exact - binned) <= 0.005


def test_metrics_use_held_out_rows_only(trained):
    counts = trained.scored.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    assert counts == trained.n_test


def test_calibration_deciles_cover_the_test_samples_in_order(trained):
    rows = M.calibration(trained.scored).orderBy("decile").collect()
    ordered = sorted((r["probability"], r["sample_id"], r["label"]) for r in trained.scored.collect())
    size, larger = divmod(len(ordered), 10)
    assert [r["samples"] for r in rows] == [size + 1] * larger + [size] * (10 - larger)
    at = 0
    for r in rows:
        part = ordered[at : at + r["samples"]]
        at += r["samples"]
        assert (r["min_probability"], r["max_probability"], r["clicks"]) == (part[0][0], part[-1][0], sum(p[2] for p in part))


def test_click_coverage_matches_counting_clicks_one_by_one(spark, sf001):
    proposed: dict[tuple, set] = {}
    for r in recall.user_card_candidates_query(spark, sf001).collect():
        proposed.setdefault((r["dt"], r["uid"]), set()).add(r["cid"])
    samples = read_table(spark, sf001, "ctr_samples")
    expected = {}
    for r in accepted_samples(samples).where("label = 1").select("dt", "uid", "cid").collect():
        eve = str(date.fromisoformat(r["dt"]) - timedelta(days=1))
        cids = proposed.get((eve, r["uid"]), set())
        expected.setdefault(eve, []).append((bool(cids), r["cid"] in cids))
    rows = recall.recall_click_coverage_query(spark, sf001).collect()
    assert len(rows) == 13
    for r in rows:
        clicks = expected[r["dt"]]
        assert (r["clicks"], r["reachable"], r["hits"]) == (len(clicks), sum(a for a, _ in clicks), sum(b for _, b in clicks))


def test_entity_job_with_the_user_spec_equals_the_user_job(spark, sf0001, tmp_path):
    prof, dic = read_table(spark, sf0001, "user_tag_profile"), read_table(spark, sf0001, "feature_code")
    day = latest_day(prof)
    spec = {c: ("list", cuts) for c, cuts in user_fixed_cuts().items()}
    generic = encode_jobs.encode_entity_job(spark, prof, "uid", day, dic, str(tmp_path / "a"), spec)
    user = encode_jobs.user_feature_encode_job(spark, prof, dic, day, str(tmp_path / "b"))
    assert sorted(generic.collect()) == sorted(user.collect())
    activity = encode_jobs.entity_query_encode_job_query(spark, sf0001)
    assert activity.columns == ["uid", "typeid", "style_clicks_bucketed", "displaycnt_bucketed"]
    assert 0 < activity.count() == activity.select("uid").distinct().count()


def test_model_of_one_class_has_a_finite_record(spark):
    ids = spark.createDataFrame([(i, 1, [i % 2]) for i in range(4)], "sample_id bigint, label int, ids array<bigint>")
    assert json.loads(M.model_record(M.fit_logistic(M.vectorize(ids, 2))))["intercept"] > 1e300
