"""Tables that streams keep current by key: each micro-batch adds the new state of the keys it touched.

A batch has a folder of its own, named by its id and overwritten when the batch is replayed, so
a restart neither loses nor repeats anything. Readers take each key's rows from the last
batch that touched it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_upserts(rows: DataFrame, touched: DataFrame, root: str, batch_id: int) -> None:
    """Replaces everything known about the keys in ``touched`` (its columns) by ``rows``.

    A key without rows is recorded too, which withdraws what it had before.
    """
    keys = touched.columns
    marked = touched.distinct().join(rows.withColumn("_there", F.lit(True)), keys, "left")
    marked.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_upserts(spark: SparkSession, root: str, keys: list[str], schema: StructType | str) -> DataFrame:
    """The current rows of all keys, with the columns of ``schema``."""
    empty = spark.createDataFrame([], schema)
    try:
        log = spark.read.schema(StructType(list(empty.schema)).add("_there", "boolean").add("batch", "long")).parquet(root)
    except AnalysisException:
        return empty
    last = log.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return log.join(last, [*keys, "batch"]).where("_there").select(*empty.columns)
