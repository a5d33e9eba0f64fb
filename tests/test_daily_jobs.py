"""Jobs that build dictionaries, samples, models and recommendations, against plain Python on their inputs."""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrcraft.operators import samples as S
from ctrcraft.operators.asof import latest_before
from ctrcraft.operators.ranks import numbered_in_order
from ctrcraft.plans import click_history, dictionary, encode_jobs, features, model, model_checks, recommend, sample_build, samples
from ctrcraft.schema import CARD_COUNT_COLUMNS, CARD_TOKEN_COLUMNS, SAMPLE_FEATURE_COLUMNS
from ctrcraft.sources.tables import days, latest_day, read_table


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def tables(spark, odd):
    return {t: read_table(spark, odd, t).cache() for t in ("ctr_samples", "user_tag_profile", "card_feature_raw", "feature_code")}


@pytest.fixture(scope="module")
def encoded(spark, tables):
    """Users and cards of all days, encoded and stored."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = tables
    users = encode_jobs.user_feature_encode_job(spark, t["user_tag_profile"], t["feature_code"], days(t["user_tag_profile"]), root, publish=False)
    cards = encode_jobs.card_feature_encode_job(spark, t["card_feature_raw"], t["feature_code"], days(t["card_feature_raw"]), root, publish=False)
    return users.cache(), cards.cache()


def test_dictionary_keeps_ids_and_numbers_new_tokens_in_order(spark, tables, odd, tmp_path):
    day = latest_day(tables["user_tag_profile"])
    # One day earlier the dictionary lacks some tokens of the day.
    known = tables["feature_code"].where(F.col("dt") < day).where("id % 3 != 0")
    args = tables["user_tag_profile"], tables["card_feature_raw"]
    got = {r["feature"]: (r["id"], r["is_new"]) for r in dictionary.dictionary_build_job(spark, *args, known, day, str(tmp_path)).collect()}
    latest = {}
    for r in sorted(known.collect(), key=lambda r: (r["dt"], r["id"])):
        latest[r["feature"]] = r["id"]
    used = set()
    for r in features.user_bucket_columns_query(spark, odd).where(F.col("dt") == day).collect():
        used |= {t for c, v in r.asDict().items() if c.endswith("_bucketed") for t in v}
    for r in features.card_bucket_columns_query(spark, odd).where(F.col("dt") == day).collect():
        cells = [r[c] for c in CARD_TOKEN_COLUMNS] + [r[f"{c}_bucketed"] for c in CARD_COUNT_COLUMNS]
        used |= {t for cell in cells for t in (cell or "").split(",")}
    new = sorted(t for t in used if t and "-1" not in t and t not in latest)
    first = 1 + max(r["id"] for r in known.collect())
    assert new and got == {f: (i, False) for f, i in latest.items()} | {f: (first + n, True) for n, f in enumerate(new)}
    # With the result as the day's dictionary, a second run finds nothing new.
    stored = dictionary.read_dictionary(spark, str(tmp_path)).select("dt", "feature", "id")
    again = dictionary.dictionary_build_job(spark, *args, stored, day, str(tmp_path / "again")).collect()
    assert {r["feature"]: r["id"] for r in again} == {f: i for f, (i, _) in got.items()} and not any(r["is_new"] for r in again)
    empty = dictionary.dictionary_build_job(spark, args[0].limit(0), args[1].limit(0), known.limit(0), day, str(tmp_path / "empty"))
    assert empty.count() == 0


def test_numbers_follow_the_order_without_gaps(spark):
    words = [f"{i * 7919 % 5000:x}" for i in range(3000)]
    df = spark.createDataFrame([(w,) for w in set(words)], "w string").repartition(7)
    assert [r["n"] for r in numbered_in_order(df, "w", "n").orderBy("w").collect()] == list(range(len(set(words))))


def test_latest_version_before_a_day(spark):
    wanted = spark.createDataFrame([("a", "2026-01-03"), ("a", "2026-01-01"), ("b", "2026-01-09"), ("a", "2026-01-03"), ("c", "2026-01-02")], "k string, day string")
    versions = spark.createDataFrame([("a", "2026-01-01"), ("a", "2026-01-03"), ("b", "2026-01-02"), ("b", "2026-01-05")], "k string, dt string")
    got = {(r["k"], r["day"]): r["version_dt"] for r in latest_before(wanted, versions, "k").collect()}
    assert got == {("a", "2026-01-03"): "2026-01-01", ("a", "2026-01-01"): None, ("b", "2026-01-09"): "2026-01-05", ("c", "2026-01-02"): None}


def _cells(row, names) -> tuple:
    return tuple("-1" if row is None else row[c] for c in names)


def test_built_samples_carry_the_cells_of_their_day(spark, tables, encoded, tmp_path):
    day = latest_day(tables["ctr_samples"])
    users = {r["uid"]: r for r in encoded[0].where(F.col("dt") == day).collect()}
    cards = {r["cid"]: r for r in encoded[1].where(F.col("dt") == day).collect()}
    accepted = S.accepted_samples(tables["ctr_samples"].where(F.col("dt") == day)).collect()
    expected = {
        (r["sample_id"], r["uid"], r["cid"], r["label"], *_cells(users.get(r["uid"]), encode_jobs.USER_CELLS), *_cells(cards.get(r["cid"]), encode_jobs.CARD_CELLS))
        for r in accepted
    }
    built = sample_build.sample_build_job(spark, tables["ctr_samples"], *encoded, day, str(tmp_path))
    assert {tuple(r) for r in built.drop("dt").collect()} == expected
    # The export reads the stored table.
    lines = samples.sample_libsvm_export_job(spark, built, day, str(tmp_path / "export"))
    assert lines.count() == len(accepted)


def test_samples_see_only_earlier_features(spark, tables, encoded, tmp_path):
    by_key = [defaultdict(dict), defaultdict(dict)]
    for table, key, found in zip(encoded, ("uid", "cid"), by_key, strict=True):
        for r in table.collect():
            found[r[key]][r["dt"]] = r
    expected = set()
    for r in S.accepted_samples(tables["ctr_samples"]).withColumn("day", F.date_format("ts", "yyyy-MM-dd")).collect():
        dts = [max((d for d in found[r[key]] if d < r["day"]), default=None) for found, key in zip(by_key, ("uid", "cid"), strict=True)]
        rows = [found[r[key]].get(d) for found, key, d in zip(by_key, ("uid", "cid"), dts, strict=True)]
        expected.add((
            r["dt"], r["sample_id"], r["uid"], r["cid"], r["label"], *dts,
            *_cells(rows[0], encode_jobs.USER_CELLS), *_cells(rows[1], encode_jobs.CARD_CELLS),
        ))
    built = sample_build.point_in_time_samples_job(spark, tables["ctr_samples"], *encoded, str(tmp_path))
    assert {tuple(r) for r in built.select("dt", "sample_id", "uid", "cid", "label", "user_dt", "card_dt", *SAMPLE_FEATURE_COLUMNS).collect()} == expected
    assert any(e[5] for e in expected) and any(e[5] is None for e in expected)


def test_recommendations_equal_scoring_pair_by_pair(spark, tables, encoded, tmp_path):
    day = latest_day(tables["user_tag_profile"])
    users, cards = (t.where(F.col("dt") == day) for t in encoded)
    ids = lambda row, cells: {int(i) for c in cells for i in row[c].split(",") if i != "-1"}
    of_user = {r["uid"]: ids(r, encode_jobs.USER_CELLS) for r in users.collect()}
    of_card = {r["cid"]: ids(r, encode_jobs.CARD_CELLS) for r in cards.collect()}
    # Give one card an id that users have too, so that it must not count twice.
    common = max(of_user.values(), key=len)
    hot = sorted(of_card)[0]
    cards = cards.withColumn("fcid", F.when(F.col("cid") == hot, ",".join(map(str, sorted(common)[:3]))).otherwise(F.col("fcid")))
    of_card = {r["cid"]: ids(r, encode_jobs.CARD_CELLS) for r in cards.collect()}
    largest = max(max(s, default=0) for s in [*of_user.values(), *of_card.values()])
    weight = {i: math.sin(i) for i in range(0, largest + 1, 2)}
    weights = spark.createDataFrame([(i, w, 0.25) for i, w in weight.items()], "id bigint, weight double, intercept double")
    pairs = [(u, c) for n, u in enumerate([*of_user, "nobody"]) for c in [*sorted(of_card)[n % 5 : n % 5 + 6], hot, "no card", hot]]
    got = recommend.card_recommendation_job(spark, spark.createDataFrame(pairs, "uid string, cid string"), users, cards, weights, day, str(tmp_path)).collect()
    assert {(r["uid"], r["cid"]) for r in got} == set(pairs) and len(got) == len(set(pairs))
    per_user = defaultdict(list)
    for r in got:
        margin = 0.25 + sum(weight.get(i, 0.0) for i in of_user.get(r["uid"], set()) | of_card.get(r["cid"], set()))
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-margin)), rel=1e-9)
        per_user[r["uid"]].append((r["rank"], -r["probability"], r["cid"]))
    for rows in per_user.values():
        assert [r[0] for r in sorted(rows)] == list(range(1, len(rows) + 1))
        assert [r[1:] for r in sorted(rows)] == sorted(r[1:] for r in rows)


def _made_up_samples(spark, n_days: int, per_day: int, labels=lambda i: None):
    """Samples whose label depends on two ids; the other feature cells are empty. Made up for the tests."""
    rng = np.random.default_rng(5)
    rows = []
    for d in range(n_days):
        dt = str(date(2026, 1, 1) + timedelta(days=d))
        for i in range(per_day):
            a, b = int(rng.integers(0, 4)), int(rng.integers(4, 7))
            p = 1 / (1 + math.exp(-(1.5 * (a == 1) - 1.2 * (b == 5) - 0.3)))
            label = labels(d) if labels(d) is not None else int(rng.random() < p)
            rows.append((dt, d * per_day + i, f"u{i % 9}", f"c{a}", label, f"{a},{b}"))
    df = spark.createDataFrame(rows, "dt string, sample_id bigint, uid string, cid string, label int, style_clicks string")
    return df.select("*", *[F.lit("-1").alias(c) for c in SAMPLE_FEATURE_COLUMNS if c != "style_clicks"])


def test_penalised_fits_reach_their_minimum(spark, tmp_path):
    made = _made_up_samples(spark, 1, 600)
    words = spark.createDataFrame([("2026-01-01", "x", 7)], "dt string, feature string, id bigint")
    rows = {r["strength"]: r for r in model_checks.penalty_search_job(spark, made, words, "2026-01-01", str(tmp_path)).collect()}
    train = [r for r in model.day_samples(made, "2026-01-01").collect() if r["part"] == "train"]
    x, y = np.zeros((len(train), 8)), np.array([r["label"] for r in train])
    for i, r in enumerate(train):
        x[i, r["ids"]] = 1
    sd = x.std(axis=0, ddof=1)
    for strength, row in rows.items():
        # Proximal gradient descent, independent of the library.
        w, b = np.zeros(8), 0.0
        for _ in range(20_000):
            g = 1 / (1 + np.exp(-(x @ w + b))) - y
            w = w - 0.5 * x.T @ g / len(y)
            w, b = np.sign(w) * np.maximum(np.abs(w) - 0.5 * strength * sd, 0), b - 0.5 * g.mean()
        z = x @ w + b
        least = np.mean(np.logaddexp(0, z) - z * y) + strength * np.sum(np.abs(w) * sd)
        assert least * 0.9999 <= row["objective"] <= least * 1.02
        assert row["nonzero"] <= 8 and 0 < row["auc_roc"] < 1
    chosen = [r for r in rows.values() if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["test_loss"] == min(r["test_loss"] for r in rows.values())
    registry = spark.read.parquet(f"{tmp_path}/registry").collect()
    assert [(r["version"], r["strength"]) for r in registry] == [("2026-01-01-l1", chosen[0]["strength"])]
    one_label = _made_up_samples(spark, 1, 30, labels=lambda d: 1)
    assert model_checks.penalty_search_job(spark, one_label, words, "2026-01-01", str(tmp_path)).count() == 0


def test_stored_models_score_the_next_day(spark, tmp_path):
    made = _made_up_samples(spark, 4, 200, labels=lambda d: 0 if d == 2 else None)
    made = made.where("dt != '2026-01-02' or sample_id % 2 = 0").unionByName(
        # An id that the model of the day before doesn't have.
        made.where("dt = '2026-01-02' and sample_id % 2 = 1").withColumn("style_clicks", F.lit("1,99"))
    )
    words = spark.createDataFrame([("2026-01-01", "x", 7)], "dt string, feature string, id bigint")
    got = {r["model_dt"]: r for r in model_checks.next_day_backtest_job(spark, made, words, str(tmp_path)).collect()}
    assert set(got) == {"2026-01-01", "2026-01-02"}  # the third day has one label, the fourth no next day
    stored = model.read_weights(spark, str(tmp_path), ["2026-01-01"]).collect()
    weight, intercept = {r["id"]: r["weight"] for r in stored}, stored[0]["intercept"]
    rows = S.sample_ids(made.where("dt = '2026-01-02'")).collect()
    p = [1 / (1 + math.exp(-(intercept + sum(weight.get(i, 0.0) for i in r["ids"])))) for r in rows]
    area = [(a > b) + 0.5 * (a == b) for a, r in zip(p, rows) if r["label"] for b, s in zip(p, rows) if not s["label"]]
    first = got["2026-01-01"]
    assert (first["samples"], first["clicks"]) == (len(rows), sum(r["label"] for r in rows))
    assert first["predicted_rate"] == pytest.approx(np.mean(p)) and first["auc_roc"] == pytest.approx(np.mean(area), abs=1e-6)
    assert got["2026-01-02"]["auc_roc"] is None
    # Trained again, a version gets files of its own and the earlier ones stay.
    before = spark.read.parquet(f"{tmp_path}/weights").count()
    model.ctr_train_job(spark, made, words, "2026-01-01", str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/weights").count() == before + len(stored)
    assert model.read_weights(spark, str(tmp_path), ["2026-01-01"]).count() == len(stored)
    assert [r["latest"] for r in model.read_registry(spark, str(tmp_path)).orderBy("sequence").collect()] == [False, False, True]


def test_click_report_counts_every_level(spark, tables, tmp_path):
    click_history.summarize_days(tables["ctr_samples"], days(tables["ctr_samples"]), str(tmp_path))
    # A day summarised again replaces its summary.
    click_history.summarize_days(tables["ctr_samples"], days(tables["ctr_samples"])[:1], str(tmp_path))
    counts = defaultdict(lambda: [0, 0, set()])
    for r in S.accepted_samples(tables["ctr_samples"]).collect():
        for level in range(8):
            key = tuple(v if level & bit else None for bit, v in ((1, r["dt"]), (2, r["typeid"] or "-1"), (4, r["areaid"] or "-1")))
            counts[key][0] += 1
            counts[key][1] += r["label"]
            counts[key][2].add(r["uid"])
    got = {tuple(r)[:3]: r for r in click_history.click_report(spark, str(tmp_path)).collect()}
    assert {k: (r["impressions"], r["clicks"]) for k, r in got.items()} == {k: (n, c) for k, (n, c, _) in counts.items()}
    assert all(abs(r["users"] - len(counts[k][2])) <= 0.05 * len(counts[k][2]) for k, r in got.items())
    assert click_history.click_report(spark, str(tmp_path / "none")).count() == 0
