"""Mixing documents of many sources so that each source gets its share of the words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrcraft.llm.words import NOT_SPACE, word_count
from ctrcraft.operators.joins import broadcast_if_small
from ctrcraft.sources.workspace import stored

# A source's words are repeated at most so many times.
MAX_REPEATS = 3
# Up to so many sources are sent to every task; a row takes about 100 bytes.
SOURCES_TO_BROADCAST = 50_000
# Draws that each source chooses from.
DRAWS = 32


def source_targets(sizes: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has one row per source with ``source_size``. Sources in the order of their
    names, null last, weigh 1, 2, 3, 1, 2, 3, ... and share all words by weight. None gets
    more than ``max_repeats`` times its own words; what is left over goes to the others by
    weight. So a target is min(cap, level * weight), and the level follows from running
    sums over the sources in the order in which their caps are reached.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn(
        "weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1
    ).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levels = ranked.withColumn("_level", level).withColumn(
        "_first", F.when(F.col("_level") * F.col("weight") <= F.col("cap"), F.col("cap") / F.col("weight"))
    )
    reached = F.min(F.when(F.col("_first").isNotNull(), F.struct("_first", "_level"))).over(everything)["_level"]
    return levels.select("source", "source_size", F.least("cap", reached * F.col("weight")).alias("target"))


def _copies(rate: Column, seed: int, draw: Column) -> Column:
    """How often a document is taken: the whole part of the rate, and once more as often as its fraction says."""
    number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), draw, F.col("doc_id")), 11) / F.lit(float(2**53))
    return (F.floor(rate) + (number < rate - F.floor(rate)).cast("int")).cast("int")


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Adds size, source_size, target and ``copies`` to every document.

    A source is repeated at the rate target / source_size: each of its documents is taken
    floor(rate) times, and once more with a probability equal to the fraction, drawn from a
    hash of the document's id and ``seed``, so reruns agree. Of several such draws a source takes
    the one that comes nearest its target, which matters where it has few documents. Rows with the same id share
    their draw. Documents without words belong to the mix at their source's rate too, but
    add nothing to it; a source without any words has the rate 0.
    """
    sizes = stored(docs.select("doc_id", "source", word_count("text", NOT_SPACE).alias("_size")))
    totals = sizes.groupBy("source").agg(F.sum("_size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MAX_REPEATS)))).otherwise(0.0)
    targets = stored(source_targets(totals).withColumn("_rate", rate)).withColumnRenamed("source", "_source")

    def with_targets(rows: DataFrame, found: DataFrame) -> DataFrame:
        return rows.join(broadcast_if_small(found, SOURCES_TO_BROADCAST), F.col("source").eqNullSafe(F.col("_source")))

    taken = [F.sum(F.col("_size") * _copies(F.col("_rate"), seed, F.lit(i))) for i in range(DRAWS)]
    drawn = with_targets(sizes, targets).groupBy("_source", "source_size", "target", "_rate").agg(F.array(*taken).alias("_taken"))
    misses = F.transform("_taken", lambda words, i: F.struct(F.abs(words - F.col("target")).alias("words"), i.alias("draw")))
    chosen = stored(drawn.select("_source", "source_size", "target", "_rate", F.array_min(misses)["draw"].alias("_draw")))
    return (
        with_targets(docs.withColumn("size", word_count("text", NOT_SPACE)), chosen)
        .withColumn("copies", _copies(F.col("_rate"), seed, F.col("_draw")))
        .drop("_source", "_rate", "_draw")
    )


def emitted(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with the columns of ``docs``."""
    taken = mixed(docs.select(F.struct("*").alias("_doc"), "doc_id", "text", "source"), seed)
    return taken.where("copies > 0").select("_doc", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")


def mixed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return mixed(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
