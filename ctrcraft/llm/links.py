"""Links between similar items that share a bucket, and the groups that links form."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrcraft.sources.workspace import stored

# Items compared with each other at once, and the most that they may hold together (shingles,
# for texts). Larger buckets are cut into blocks within both, and every pair of blocks is a
# task's unit of work. An item is sent once for every block of its bucket, so blocks are as
# large as a task's memory allows.
BLOCK, BLOCK_CONTENT = 512, 400_000

Compare = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt anew, so that a join after an aggregation can split its hot keys."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def shared_buckets(members: DataFrame) -> DataFrame:
    """(id, buckets): for each item of ``members`` (id, bucket, size), its buckets with other items in them.

    Of buckets with the same items, which find the same pairs, only one is kept. ``buckets`` is
    a sorted array of (bucket, blocks), where blocks is the number of parts to cut it into.
    """
    sizes = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("content"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who")
    ).where("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("content") / BLOCK_CONTENT)).cast("int")
    kept = sizes.groupBy("n", "content", "who").agg(F.min("bucket").alias("bucket")).select("bucket", blocks.alias("blocks"))
    return members.join(kept, "bucket").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("bucket", "blocks"))).alias("buckets"))


def linked_pairs(items: DataFrame, compare: Compare) -> DataFrame:
    """Compares all items that share a bucket: rows of (id, links, root).

    ``items`` has (id, weight, buckets, ...), with the buckets of :func:`shared_buckets` and
    what ``compare`` reads. ``compare`` takes a table of items and returns a function of two
    arrays of rows that gives the matrix of similar pairs. Every pair is counted in the first
    bucket that it shares, so an id's ``links`` add up to the weight of all items similar to
    it. ``root`` is the smallest id that links within the bucket lead to. Pairs never leave a task.
    """
    placed = items.withColumn("at", F.explode("buckets"))
    blocks = F.col("at.blocks")
    units = (
        placed.withColumn("buckets", F.col("buckets.bucket"))
        .withColumn("block", F.pmod(F.xxhash64("id", "at.bucket"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            F.col("at.bucket").alias("bucket"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "block", *items.columns,
        )
    )
    unit = ["bucket", "low", "high"]
    return (
        units.repartition(*unit).sortWithinPartitions(*unit)
        .mapInArrow(lambda batches: _links(batches, compare), "id long, links long, root long")
    )


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each unit, which may lie in more than one batch."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        keys = np.stack([table[c].to_numpy() for c in ("bucket", "low", "high")])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(table)]
        for a, b in zip(edges[:-2], edges[1:-1], strict=True):
            yield table.slice(a, b - a)
        rest = table.slice(edges[-2])
    if rest:
        yield rest


def _links(batches: Iterator[pa.RecordBatch], compare: Compare) -> Iterator[pa.RecordBatch]:
    for unit in _units(batches):
        unit = unit.combine_chunks()
        bucket, low, high = (unit[c][0].as_py() for c in ("bucket", "low", "high"))
        ids, weight, block = (unit[c].to_numpy() for c in ("id", "weight", "block"))
        similar = compare(unit)
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if not len(a) or not len(b):
            continue
        i, j = np.nonzero(similar(a, b))
        i, j = a[i], b[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        if not len(i):
            continue
        root = _roots(ids, i, j)
        # Buckets are sorted, so a pair belongs here unless both have an earlier one in common.
        lists = unit["buckets"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        named = lists.flatten().to_numpy()
        early = np.zeros(len(i), bool)
        for other in np.unique(named[named < bucket]):
            inside = np.zeros(len(ids), bool)
            inside[owner[named == other]] = True
            early |= inside[i] & inside[j]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, i[~early], weight[j[~early]])
        np.add.at(links, j[~early], weight[i[~early]])
        used = np.unique(np.concatenate([i, j]))
        yield pa.RecordBatch.from_arrays([pa.array(x[used]) for x in (ids, links, root)], ["id", "links", "root"])


def _roots(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest id that each item reaches over the pairs (i, j)."""
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, root[i])
        if (root == before).all():
            return root


def components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable over ``edges`` (id, root), for ids with an edge.

    Stars are alternately hung from each node's smallest neighbour and from the smallest of
    its smaller ones, until nothing changes, which takes few rounds for any shape of group.
    A hub is a key with many edges in a join, which adaptive execution can split.
    """
    tree = lambda df: df.where("id > root").distinct()
    edges = stored(tree(edges.select(F.greatest("id", "root").alias("id"), F.least("id", "root").alias("root"))))
    measure = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)")))
    state = edges.select(measure).first()[0]
    while state[0]:
        both = edges.union(edges.select("root", "id"))
        least = lambda df: spread(df.groupBy("id").agg(F.min("root").alias("least")))
        large = both.join(least(both), "id").where("root > id").select(F.col("root").alias("id"), F.least("least", "id").alias("root"))
        large = tree(large)
        small = large.join(least(large), "id").select(
            F.when(F.col("root") == F.col("least"), F.col("id")).otherwise(F.col("root")).alias("id"), F.col("least").alias("root")
        )
        edges = stored(tree(small))
        before, state = state, edges.select(measure).first()[0]
        if state == before:
            break
    return edges.select("id", F.col("root").alias("component"))
