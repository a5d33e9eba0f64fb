"""What the jobs store (encoded tables, sample files, allow-lists, models) holds what they promise."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ctrcraft.operators import samples as S
from ctrcraft.plans import encode_jobs, features, model, samples
from ctrcraft.schema import USER_LIST_COLUMNS
from ctrcraft.sinks.store import read_outbox
from ctrcraft.sources.tables import latest_day, read_table


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def day(spark, odd) -> str:
    return latest_day(read_table(spark, odd, "ctr_samples"))


@pytest.fixture(scope="module")
def words(spark, odd, day) -> dict[str, int]:
    """The day's dictionary: the largest id of each feature."""
    found: dict[str, int] = {}
    for r in read_table(spark, odd, "feature_code").where(F.col("dt") == day).collect():
        found[r["feature"]] = max(r["id"], found.get(r["feature"], -1))
    return found


def _rows(df, key) -> dict[str, dict]:
    rows = [r.asDict() for r in df.collect()]
    assert len({r[key] for r in rows}) == len(rows)
    return {r.pop(key): {c: v for c, v in r.items() if c != "dt"} for r in rows}


@pytest.mark.parametrize("kind", ["card", "user"])
def test_selected_encoding_keeps_allowed_ids_only(spark, odd, day, kind, tmp_path):
    dictionary, lines = read_table(spark, odd, "feature_code"), read_table(spark, odd, "feature_allow_list")
    key, table = ("cid", "card_feature_raw") if kind == "card" else ("uid", "user_tag_profile")
    job = getattr(encode_jobs, f"{kind}_feature_encode_job")
    selected = getattr(encode_jobs, f"{kind}_selected_encode_job")
    raw = read_table(spark, odd, table)
    allowed = {int(e) for r in lines.collect() for e in (x.strip() for x in r["line"].split(",")) if re.fullmatch("[0-9]+", e)}
    expected = {}
    for k, cells in _rows(job(spark, raw, dictionary, day, str(tmp_path / "all"), publish=False), key).items():
        kept = {c: ",".join(i for i in v.split(",") if int(i) in allowed) or "-1" for c, v in cells.items()}
        if set(kept.values()) != {"-1"}:
            expected[k] = kept
    assert expected and _rows(selected(spark, raw, dictionary, lines, day, str(tmp_path / "some")), key) == expected
    assert read_outbox(spark, f"{tmp_path}/some/outbox").count() == 0


def test_cuts_stored_earlier_are_used_as_they_are(spark, odd, day, tmp_path):
    raw, dictionary = read_table(spark, odd, "card_feature_raw"), read_table(spark, odd, "feature_code")
    fitted = encode_jobs.card_feature_encode_job(spark, raw, dictionary, day, str(tmp_path), publish=False)
    same_day = encode_jobs.card_encode_stored_cuts(spark, raw, dictionary, day, day, str(tmp_path))
    assert _rows(same_day, "cid") == _rows(fitted, "cid")
    # Larger counts a day later don't move the cuts.
    later = raw.where(F.col("dt") == day).withColumn("vvcnt", F.lit("1e9")).withColumn("dt", F.lit("2099-01-01"))
    known = dictionary.where(F.col("dt") == day).withColumn("dt", F.lit("2099-01-01"))
    encoded = encode_jobs.card_encode_stored_cuts(spark, later.unionByName(raw), known, day, "2099-01-01", str(tmp_path))
    top = {r["vvcnt_bucketed"] for r in encoded.collect()}
    cuts = spark.read.parquet(f"{tmp_path}/cuts/cards/dt={day}").where("column = 'vvcnt'").first()["cuts"]
    token = known.where(F.col("feature") == f"vvcnt_{len(cuts)}").agg(F.max("id")).first()[0]
    assert top == {str(token) if token is not None else "-1"}


NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _entries(cell: str) -> list[tuple[str, float]]:
    pairs = [e.split(":", 1) for e in cell.split(",") if ":" in e and "-1" not in e]
    return [(n, float(v)) for n, v in pairs if re.fullmatch(NUMBER, v)]


def test_user_lists_are_bucketed_by_pooled_quantiles(spark, odd, day, words, tmp_path):
    rows = features.complete_profile_rows(read_table(spark, odd, "user_tag_profile")).collect()
    pooled = defaultdict(list)
    for r in rows:
        for c in USER_LIST_COLUMNS:
            pooled[r["dt"], c] += [v for _, v in _entries(r[c])]
    cuts = {k: sorted({sorted(v)[math.ceil(j * len(v) / 5) - 1] for j in range(1, 5)}) for k, v in pooled.items() if v}
    tokens = lambda r, c: sorted({f"{n}_{sum(x <= v for x in cuts[r['dt'], c])}" for n, v in _entries(r[c])})
    expected = {(r["dt"], r["uid"]): [tokens(r, c) for c in USER_LIST_COLUMNS] for r in rows}
    got = features.user_quantile_columns_query(spark, odd).collect()
    assert {(r["dt"], r["uid"]): [r[f"{c}_bucketed"] for c in USER_LIST_COLUMNS] for r in got} == expected
    # The encoding job turns the same tokens into ids.
    ids = {}
    for (dt, uid), lists in expected.items():
        cells = [",".join(str(words[t]) for t in x if t in words) or "-1" for x in lists]
        if dt == day and set(cells) != {"-1"}:
            ids[uid] = dict(zip(encode_jobs.USER_CELLS, cells, strict=True))
    profile, dictionary = read_table(spark, odd, "user_tag_profile"), read_table(spark, odd, "feature_code")
    job = encode_jobs.user_feature_encode_job(spark, profile, dictionary, day, str(tmp_path), quantile=True)
    assert _rows(job, "uid") == ids
    assert read_outbox(spark, f"{tmp_path}/outbox").count() == len(ids)


def test_exported_sample_files_read_back_as_they_were(spark, odd):
    ids = S.sample_ids(read_table(spark, odd, "ctr_samples")).collect()
    got = samples.libsvm_read_back_query(spark, odd).collect()
    assert Counter((r["label"], tuple(r["indices"])) for r in got) == Counter((float(r["label"]), tuple(r["ids"])) for r in ids)
    assert {r["size"] for r in got} == {1 + max(max(r["ids"], default=-1) for r in ids)}


def test_allow_list_file_holds_the_selected_ids(spark, odd, day, tmp_path):
    top = model.feature_selection_job(spark, read_table(spark, odd, "ctr_samples"), day, f"{tmp_path}/allow").collect()
    lines = [r["value"] for r in spark.read.text(f"{tmp_path}/allow").collect()]
    assert lines == [",".join(str(i) for i in sorted(r["id"] for r in top))]
    assert {r["id"] for r in features.read_allow_list(spark.createDataFrame([(lines[0],)], "line string")).collect()} == {r["id"] for r in top}


def test_a_trained_model_is_stored_whole(spark, odd, day, tmp_path):
    rows, dictionary = read_table(spark, odd, "ctr_samples"), read_table(spark, odd, "feature_code")
    out = model.ctr_train_job(spark, rows, dictionary, day, str(tmp_path)).first()
    run = model.latest_runs(spark, str(tmp_path)).first()["run"]
    weights = {r["id"]: r["weight"] for r in model.read_weights(spark, str(tmp_path), [day]).collect()}
    record = json.loads(spark.read.text(f"{tmp_path}/records/run={run}").first()["value"])
    dense = record["values"] if record["type"] == 1 else [0.0] * record["size"]
    for i, v in zip(record.get("indices", []), record["values"]) if record["type"] == 0 else ():
        dense[i] = v
    assert dict(enumerate(dense)) == weights and len(weights) == model.day_width(model.day_samples(rows, day), dictionary, day)
    metrics = spark.read.parquet(f"{tmp_path}/metrics/run={run}").first()
    assert metrics["version"] == day and all(metrics[c] == out[c] for c in out.asDict())
    parts = Counter(r["part"] for r in model.day_samples(rows, day).collect())
    assert (out["n_train"], out["n_test"]) == (parts["train"], parts["test"])


def test_retraining_on_selected_ids_uses_no_others(spark, odd, day, tmp_path):
    rows, dictionary = read_table(spark, odd, "ctr_samples"), read_table(spark, odd, "feature_code")
    model.selected_feature_retrain(spark, rows, dictionary, day, f"{tmp_path}/models", f"{tmp_path}/allow")
    kept = {int(i) for i in spark.read.text(f"{tmp_path}/allow").first()["value"].split(",")}
    weights = model.read_weights(spark, f"{tmp_path}/models", [f"{day}-selected"]).where("weight != 0").collect()
    assert weights and {r["id"] for r in weights} <= kept
