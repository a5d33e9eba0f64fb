"""Delivering outbox messages to the message queue that serving consumes.

The outbox is the durable record of what should be sent: one row per
(dt, mtype, key). Delivery takes the messages whose content is not the one last
delivered for their key and either hands each partition's messages to a caller-supplied queue
client (``send``), or, by default, adds them as JSON lines to a spool folder per day
and type, which the queue's file forwarder picks up. Messages are logged as delivered
only after all of them went out, so a restart resends them (at-least-once; consumers
de-duplicate on (mtype, key)).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ctrcraft.plans import encode_jobs as E
from ctrcraft.plans import recall as R
from ctrcraft.sinks.store import read_outbox
from ctrcraft.sources.tables import days, read_table
from ctrcraft.sources.workspace import stored, workspace

Sender = Callable[[Iterable[Row]], None]


DELIVERED = "dt string, mtype string, key string, content bigint, delivery bigint"


def publish_outbox(spark: SparkSession, outbox_root: str, spool_root: str, progress_root: str, send: Sender | None = None) -> DataFrame:
    """Deliver every new or changed message of the outbox; returns (dt, mtype, messages) delivered so far."""
    log = f"{progress_root}/delivered"

    def delivered() -> DataFrame:
        try:
            # Entries without a number are older than all others.
            return spark.read.schema(DELIVERED).parquet(log).fillna(0, ["delivery"])
        except AnalysisException:
            return spark.createDataFrame([], DELIVERED)

    keys = ["dt", "mtype", "key", "content"]
    outbox = read_outbox(spark, outbox_root).withColumn("content", F.xxhash64("value"))
    latest = delivered().groupBy("dt", "mtype", "key").agg(F.max_by("content", "delivery").alias("content"))
    todo = stored(outbox.join(latest, keys, "left_anti"))
    if not todo.isEmpty():
        if send is None:
            todo.select("dt", "mtype", "value").write.mode("append").partitionBy("dt", "mtype").text(spool_root)
        else:
            todo.foreachPartition(send)
        number = (delivered().agg(F.max("delivery")).first()[0] or 0) + 1
        todo.select(*keys, F.lit(number).cast("bigint").alias("delivery")).write.mode("append").parquet(log)
    return delivered().groupBy("dt", "mtype").agg(F.count_distinct("key").alias("messages"))


def queue_message_publish_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the outbox with every day's u2p, p2c, c2f and u2f messages, then deliver them to the spool."""
    ws = workspace(spark, tables_dir)
    profile = read_table(spark, tables_dir, "user_tag_profile")
    cands = read_table(spark, tables_dir, "tag_card_candidates")
    raw = read_table(spark, tables_dir, "card_feature_raw")
    root = f"{ws}/publish"
    R.user_tag_recall_job(spark, profile, days(profile), f"{root}/outbox", store_root=root)
    R.tag_card_recall_job(spark, cands, days(cands), f"{root}/outbox", store_root=root)
    dictionary = read_table(spark, tables_dir, "feature_code")
    E.card_feature_encode_job(spark, raw, dictionary, days(raw), root)
    E.user_feature_encode_job(spark, profile, dictionary, days(profile), root)
    return publish_outbox(spark, f"{root}/outbox", f"{root}/spool", f"{root}/progress")
