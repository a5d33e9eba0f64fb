"""Streams keyed by card, hour or user end as a plain computation over all their rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ctrcraft.operators import samples as S
from ctrcraft.sinks.upserts import read_upserts, write_upserts
from ctrcraft.sources.tables import days, read_table
from ctrcraft.streaming import clicks


@pytest.fixture(scope="module")
def samples(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "ctr_samples").cache()


def _stream(spark, parts, inbox: str, files: int = 1):
    """A stream that reads each of ``parts`` as a file of its own, ``files`` at a time."""
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(inbox)
    return spark.readStream.schema(parts[0].schema).option("maxFilesPerTrigger", files).parquet(inbox)


def _utc(ts):
    return ts.replace(tzinfo=ts.tzinfo or timezone.utc)


def test_hourly_clicks_count_late_rows_apart(spark, samples, tmp_path):
    by_day = [samples.where(F.col("dt") == d) for d in days(samples)]
    parts = [p for d in by_day for p in (d, d.where("sample_id % 2 = 0"))]
    clicks.hourly_clicks_stream(_stream(spark, parts, f"{tmp_path}/in", 5), str(tmp_path)).awaitTermination()
    expected = defaultdict(lambda: [0, 0, 0])
    for r in S.accepted_samples(samples).collect():
        shown = _utc(r["ts"])
        totals = expected[shown.replace(minute=0, second=0, microsecond=0), r["cid"]]
        late = date.fromisoformat(r["dt"]) - shown.date() > timedelta(days=1)
        totals[2] += late
        totals[0] += not late
        totals[1] += (not late) * r["label"]
    got = clicks.hourly_clicks(spark, str(tmp_path)).collect()
    assert {(_utc(r["hour"]), r["cid"]): [r["impressions"], r["clicks"], r["too_late"]] for r in got} == dict(expected)
    assert sum(r["too_late"] for r in got) > 0 and all((r["click_rate"] is None) == (r["impressions"] == 0) for r in got)


def _visits(rows) -> Counter:
    found, by_user = Counter(), defaultdict(list)
    for r in rows:
        by_user[r["uid"]].append((_utc(r["ts"]), r["cid"], r["label"]))
    for uid, seen in by_user.items():
        visit = []
        for s in [*sorted(seen), None]:
            if visit and (s is None or s[0] - visit[-1][0] >= timedelta(minutes=30)):
                found[uid, visit[0][0], visit[-1][0], len(visit), sum(v[2] for v in visit), len({v[1] for v in visit})] += 1
                visit = []
            visit.append(s)
    return found


def test_visits_join_when_late_samples_arrive(spark, samples, tmp_path):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    with pytest.raises(ValueError, match=name):
        clicks.user_visits_stream(samples, str(tmp_path))
    # Samples of a user follow each other within minutes here, so that parts split visits. Made up for the test.
    close = samples.withColumn("ts", F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(10**11)) + F.pmod("sample_id", F.lit(97)) * 10**8))
    parts = [close.where(F.pmod("sample_id", F.lit(3)) == i) for i in range(3)] + [close]
    spark.conf.set(name, clicks.ROCKSDB)
    try:
        clicks.user_visits_stream(_stream(spark, parts, f"{tmp_path}/in"), str(tmp_path)).awaitTermination()
    finally:
        spark.conf.set(name, before)
    expected = _visits(S.accepted_samples(close).collect())
    got = clicks.user_visits(spark, str(tmp_path)).collect()
    assert Counter((r["uid"], _utc(r["visit_start"]), _utc(r["visit_end"]), *tuple(r)[3:]) for r in got) == expected
    assert any(k[3] > 2 for k in expected)


def test_upserts_replace_all_rows_of_a_key(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(list(r), "k string, v int")
    keys = lambda *k: spark.createDataFrame([(x,) for x in k], "k string")
    root = str(tmp_path / "log")
    read = lambda: sorted(map(tuple, read_upserts(spark, root, ["k"], "k string, v int").collect()))
    assert read() == []
    write_upserts(rows(("a", 1), ("a", 2), ("b", 3)), keys("a", "b"), root, 0)
    write_upserts(rows(("a", 4)), keys("a", "b"), root, 1)
    write_upserts(rows(("a", 4)), keys("a", "b"), root, 1)  # replayed
    assert read() == [("a", 4)]
