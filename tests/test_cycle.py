"""The whole day's cycle with restarts, and models that compare the user's clicks with the card."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ctrcraft.operators import samples as S
from ctrcraft.plans import daily_cycle, match_features, model
from ctrcraft.schema import SAMPLE_FEATURE_COLUMNS
from ctrcraft.sinks.store import read_outbox
from ctrcraft.sources.tables import latest_day, read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return {t: read_table(spark, os.path.join(data_root, "odd"), t).cache() for t in daily_cycle.TABLES}


def _expected_matches(samples, words) -> dict[int, set[str]]:
    features = defaultdict(set)
    for r in words:
        features[str(r["id"])].add(r["feature"])

    def tags(cell, pattern):
        found = {re.fullmatch(pattern, f) for i in (cell or "").split(",") for f in features[i] if f}
        return {m[1] for m in found if m}

    cells = {"style": "styleid", "type": "typeid", "area": "areaid"}
    return {
        r["sample_id"]: {k for k, c in cells.items() if tags(r[f"{k}_clicks"], rf"{k}_(\d+)_\d+") & tags(r[c], rf"{k}id_(\d+)")}
        for r in samples
    }


def test_matches_equal_a_lookup_sample_by_sample(spark, tables):
    day = latest_day(tables["ctr_samples"])
    words = tables["feature_code"].where(F.col("dt") == day)
    # An id with two features stands for both.
    clicked = words.where("feature rlike '^style_[0-9]+_[0-9]+$'").orderBy("id").first()
    words = words.union(words.where("feature like 'styleid_%'").limit(5).select(*[F.lit(clicked["id"]).alias(c) if c == "id" else c for c in words.columns]))
    samples = tables["ctr_samples"].where(F.col("dt") == day)
    got = {r["sample_id"]: set(r["matches"]) for r in match_features.with_matches(samples, words).collect()}
    assert got == _expected_matches(S.accepted_samples(samples).collect(), words.collect())
    assert any(got.values())


def test_matches_teach_what_single_ids_cannot(spark, tmp_path):
    # Made-up samples: users click cards of the style they clicked before, whichever style that is.
    day = "2026-01-01"
    words = [(day, f"style_{t}_0", t) for t in range(6)] + [(day, f"styleid_{t}", 6 + t) for t in range(6)]
    rows = [(day, i, f"u{i}", "c", int((i % 6 == i // 6 % 6) != (i % 17 == 0)), str(i % 6), str(6 + i // 6 % 6)) for i in range(720)]
    samples = spark.createDataFrame(rows, "dt string, sample_id bigint, uid string, cid string, label int, style_clicks string, styleid string")
    samples = samples.select("*", *[F.lit("-1").alias(c) for c in SAMPLE_FEATURE_COLUMNS if c not in samples.columns])
    dictionary = spark.createDataFrame(words, "dt string, feature string, id bigint")
    plain, matched = match_features.match_feature_train_job(spark, samples, dictionary, day, str(tmp_path)).orderBy("with_matches").collect()
    assert plain["style_matches"] == matched["style_matches"] == 120 and matched["type_matches"] == matched["area_matches"] == 0
    assert matched["objective"] < 0.8 * plain["objective"] and matched["auc_roc"] > plain["auc_roc"] + 0.1
    weights = {r["id"]: r["weight"] for r in model.read_weights(spark, str(tmp_path), [f"{day}-matches"]).collect()}
    assert len(weights) == 15 and weights[12] > 1 and weights[13] == weights[14] == 0
    for few in (samples.where("label = 1"), samples.limit(0)):
        assert match_features.match_feature_train_job(spark, few, dictionary, day, str(tmp_path)).count() == 0


def test_a_stopped_cycle_goes_on_and_ends_like_an_unbroken_one(spark, tables, tmp_path, monkeypatch):
    day = latest_day(tables["ctr_samples"])
    whole = daily_cycle.daily_cycle_job(spark, tables, day, str(tmp_path / "whole")).collect()
    root = str(tmp_path / "stopped")
    ran = []

    def stopping(name, after):
        """Lets a step fail the first time, before or after it has stored its results."""
        step = getattr(daily_cycle.DailyCycle, name)

        def run(self):
            ran.append(name)
            if after or ran.count(name) > 1:
                step(self)
            if ran.count(name) == 1:
                raise RuntimeError("stopped")

        monkeypatch.setattr(daily_cycle.DailyCycle, name, run)

    stopping("encode_cards", True)
    stopping("export_samples", False)
    stopping("train", True)
    for _ in range(3):
        with pytest.raises(RuntimeError, match="stopped"):
            daily_cycle.daily_cycle_job(spark, tables, day, root)
    again = daily_cycle.daily_cycle_job(spark, tables, day, root).collect()
    assert ran == [n for n in ("encode_cards", "export_samples", "train") for _ in range(2)]
    assert sorted(again) == sorted(whole) and [r["step"] for r in sorted(again)] == list(range(1, 9))
    by_job = {r["job"]: r for r in again}
    assert by_job["sample_libsvm_export_job"]["ids"] == by_job["sample_build_job"]["ids"] > 0
    assert by_job["card_recommendation_job"]["rows"] > 0 and by_job["card_recommendation_job"]["ids"] is None
    assert model.read_registry(spark, f"{root}/models").count() == 1
    messages = read_outbox(spark, f"{root}/outbox")
    assert messages.count() == messages.select("dt", "mtype", "key").distinct().count()
    assert messages.count() == by_job["user_feature_encode_job"]["rows"] + by_job["card_feature_encode_job"]["rows"]
    kinds = {r["kind"]: r["n"] for r in spark.read.parquet(f"{root}/models/encoding").groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert kinds["feature"] == by_job["dictionary_build_job"]["rows"] and kinds["selected"] == 10 and kinds["cuts"] > 0


def test_a_day_of_one_label_has_no_model(spark, tables, tmp_path):
    day = latest_day(tables["ctr_samples"])
    refused = tables | {"ctr_samples": tables["ctr_samples"].where("label = 0")}
    rows = {r["step"]: r["rows"] for r in daily_cycle.daily_cycle_job(spark, refused, day, str(tmp_path)).collect()}
    assert rows[5] > 0 and rows[7] == rows[8] == 0
