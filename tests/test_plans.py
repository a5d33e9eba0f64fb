"""Physical plans: built-in expressions only, and no shuffles beyond the ones a query needs."""

from __future__ import annotations

import re
import tempfile
import threading

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ctrcraft.operators import joins
from ctrcraft.operators import samples as S
from ctrcraft.operators.joins import broadcast_if_small
from ctrcraft.operators.model import fit_logistic, vector_indices, vectorize
from ctrcraft.plans import encode_jobs, features, model, recall, samples
from ctrcraft.sinks.store import done_days
from ctrcraft.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _hash_exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        recall.user_top_tags_query, recall.tag_top_cards_query, recall.card_top_items_query,
        features.encode_card_tokens_query, features.user_bucket_columns_query, samples.sample_feature_ids_query,
        model.chi_square_scores_query, features.malformed_list_entries_query,
    ],
)
def test_no_python_evaluation(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_user_tag_recall_shuffles_once(spark, sf0001):
    ex = _hash_exchanges(_plan(recall.user_top_tags_query(spark, sf0001)))
    assert len(ex) == 1 and ex[0].startswith("dt#") and "uid#" in ex[0]


def test_tag_card_recall_shuffles_once(spark, sf0001):
    ex = _hash_exchanges(_plan(recall.tag_top_cards_query(spark, sf0001)))
    assert len(ex) == 1 and "style#" in ex[0]


def test_encoding_regroup_reuses_the_dedupe_partitioning(spark, sf0001):
    plan = _plan(features.encode_card_tokens_query(spark, sf0001))
    ex = _hash_exchanges(plan)
    # one exchange de-duplicates the cards, one aggregates the (broadcast) dictionary
    assert len(ex) == 2
    assert "BroadcastHashJoin" in plan


def test_day_filter_reaches_the_scan(spark, sf0001):
    df = read_table(spark, sf0001, "card_feature_raw").where(F.col("dt") == "2026-10-03").select("cid")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2026-10-03)]" in plan
    assert "ReadSchema: struct<cid:string,dt:string>" in plan or "ReadSchema: struct<cid:string>" in plan


def test_card_encode_job_stores_day_and_outbox(spark, sf0001):
    raw = read_table(spark, sf0001, "card_feature_raw")
    dic = read_table(spark, sf0001, "feature_code")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = encode_jobs.card_feature_encode_job(spark, raw, dic, "2026-10-03", root)
    n = out.count()
    from ctrcraft.sinks.store import read_outbox

    box = read_outbox(spark, f"{root}/outbox").where("dt = '2026-10-03' and mtype = 'c2f'")
    assert box.count() == n
    # a rerun leaves one message per card
    encode_jobs.card_feature_encode_job(spark, raw, dic, "2026-10-03", root)
    assert read_outbox(spark, f"{root}/outbox").where("dt = '2026-10-03' and mtype = 'c2f'").count() == n


def test_a_lookup_too_large_to_broadcast_lets_the_join_split_hot_keys(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 90_000, 1, 8).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"), F.rand(1).alias("x"))
        lookup = spark.range(90_000).groupBy(F.col("id").alias("k")).agg(F.max("id").alias("v"))
        joined = rows.join(broadcast_if_small(lookup, max_rows=10), "k", "left")
        assert len(joined.collect()) == 90_000
        assert "skew=true" in _plan(joined)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_wide_lookups_are_broadcast_only_if_they_have_few_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_WIDE_ROWS", 10)
    narrow = spark.range(11).select(F.col("id").alias("k"), F.lit("x").alias("cell"))
    wide = narrow.select("k", *[F.col("cell").alias(f"cell{i}") for i in range(9)])
    hinted = lambda df: "broadcast" in spark.range(5).withColumnRenamed("id", "k").join(broadcast_if_small(df), "k")._jdf.queryExecution().logical().toString()
    assert hinted(narrow) and hinted(wide.where("k < 10")) and not hinted(wide)


def test_exports_shuffle_lines_and_not_the_cells(spark, sf0001):
    table = read_table(spark, sf0001, "ctr_samples")
    lines = S.lines_from_versions(S.line_versions(table))
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, S.libsvm_lines(S.sample_ids(table)).collect()))
    shuffled = _plan(S.line_versions(table)).split("Exchange hashpartitioning")[0]
    assert "style_clicks" not in shuffled


def test_vectors_are_read_without_a_detour_over_json(spark):
    vectors = spark.createDataFrame([(Vectors.sparse(5, [1, 3], [1.0, 1.0]),), (Vectors.dense([0.0, 1.0, 1.0]),)], ["v"])
    found = vectors.select(vector_indices("v").alias("at"))
    assert [r["at"] for r in found.collect()] == [[1, 3], [1, 2]]
    assert "json" not in _plan(found).lower()


def test_models_are_fitted_side_by_side_and_stored_in_order(spark, monkeypatch):
    both, stored = threading.Barrier(2, timeout=60), []
    monkeypatch.setattr(model, "train_day", lambda spark, samples, dictionary, day: both.wait())
    monkeypatch.setattr(model, "_evaluated", lambda spark, tm: spark.range(1))
    monkeypatch.setattr(model, "store_model", lambda spark, tm, root, version, metrics: stored.append(version))
    days = ["2026-10-02", "2026-10-01", "2026-10-03", "2026-10-02"]
    model.ctr_train_jobs(spark, None, None, days, "")
    assert stored == days


def test_a_backfill_that_fails_keeps_its_finished_days(spark, sf0001, monkeypatch):
    table = read_table(spark, sf0001, "ctr_samples")
    days = ["2026-10-01", "2026-10-02", "2026-10-03", "2026-10-04"]
    root, exported, fail = tempfile.mkdtemp(prefix="run-", dir="/tmp"), [], True

    def export(spark, rows, some, out_root):
        if fail and some == days[2:3]:
            raise RuntimeError("made-up failure on the third day")
        exported.extend(some)

    monkeypatch.setattr(samples, "export_days", export)
    with pytest.raises(RuntimeError):
        samples.export_backfill(spark, table, f"{root}/out", f"{root}/progress", days)
    assert done_days(spark, f"{root}/progress", "sample_export") == set(days[:2])
    fail = False
    samples.export_backfill(spark, table, f"{root}/out", f"{root}/progress", days)
    assert exported == days


def test_a_fit_builds_its_rows_once(spark):
    built = spark.sparkContext.accumulator(0)

    def label(i: int) -> int:
        built.add(1)
        return i % 2

    rows = spark.range(60).select(F.array(F.col("id") % 3).alias("ids"), F.udf(label, "int")("id").alias("label"))
    fitted = fit_logistic(vectorize(rows, 3))
    assert fitted.numFeatures == 3 and built.value == 60
