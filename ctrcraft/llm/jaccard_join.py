"""Similarity join of documents on the Jaccard index of their word n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.llm.links import components, linked_pairs, shared_buckets
from ctrcraft.llm.words import ALPHANUMERIC, LOWER_CASE, Words, blocks, mixed_bits
from ctrcraft.sources.workspace import stored

SHINGLE = 5
MIN_JACCARD = 0.8
TARGET_RECALL = 0.999

# Tokens sampled from every set, and how many of them a node of the recursion splits on.
TOKENS = 24
BRANCHES = 2
# Shingles whose tokens are drawn at once.
DRAWN_AT_ONCE = 8_192
# Buckets up to this size are compared as they are, larger ones split further.
SMALL_BUCKET = 128
# A bucket of which a child keeps this share holds copies: splitting it would not end.
COPIES_SHARE = 0.7


def runs_needed(jaccard: float, recall: float, branches: int = BRANCHES) -> int:
    """Runs of the recursion until a pair at the threshold meets with the given probability.

    A pair keeps on meeting at a node with the probability 1 - q of a branching process in
    which each of ``branches`` children survives with the probability ``jaccard``.
    """
    q = 0.0
    for _ in range(200):
        q = (1 - jaccard + jaccard * q) ** branches
    if q > 1 - 1e-6:
        raise ValueError("more branches are needed at this threshold")
    return math.ceil(math.log(1 - recall) / math.log(q)) if q else 1


def _shingles(words: Words, text: int, hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct shingles of one text; one that is shorter than a shingle is a shingle itself."""
    first, last = words.first[text], words.first[text + 1]
    if last - first >= n:
        return np.unique(hashes[first : last - n + 1])
    whole = np.array([last - first], np.uint64)
    for h in words.hash[first:last]:
        whole = mixed_bits(whole ^ h)
    return whole[: last - first]


def _sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, distinct shingles) of the texts of ``batch``."""
    for start, data, offsets in blocks(batch["text"]):
        words = Words(data, offsets, ALPHANUMERIC, LOWER_CASE)
        hashes, _ = words.windows(n)
        for text in range(len(offsets) - 1):
            yield start + text, _shingles(words, text, hashes, n)


def _drawn(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The smallest hash of the shingles under each seed."""
    least = np.full(len(seeds), 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), DRAWN_AT_ONCE):
        some = shingles[i : i + DRAWN_AT_ONCE]
        hashes = (some ^ (some >> np.uint64(31)))[None, :] * seeds[:, None]
        hashes ^= hashes >> np.uint64(29)
        np.minimum(least, hashes.min(axis=1), out=least)
    return least.view(np.int64)


def token_table(docs: DataFrame, n: int = SHINGLE, tokens: int = TOKENS) -> DataFrame:
    """(id, set_a, set_b, size, tokens): a fingerprint of each document's shingles and a sample of them.

    Token t is the shingle with the smallest of the t-th hashes, so two documents have the
    same token with a probability equal to their Jaccard index. Documents without words are left out.
    """
    seeds = mixed_bits(np.arange(1, tokens + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch["doc_id"].to_numpy(zero_copy_only=False), []
            for row, s in _sets(batch, n):
                if len(s):
                    rows.append((ids[row], s.sum(), mixed_bits(s).sum(), len(s), _drawn(s, seeds)))
            if rows:
                a, b, c, d, e = zip(*rows, strict=True)
                lists = pa.ListArray.from_arrays(np.arange(len(e) + 1, dtype=np.int32) * tokens, np.concatenate(e))
                arrays = [pa.array(np.array(a, np.int64)), *[pa.array(np.array(x, np.uint64).view(np.int64)) for x in (b, c)], pa.array(np.array(d, np.int64)), lists]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "set_a", "set_b", "size", "tokens"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        sample, "id long, set_a long, set_b long, size long, tokens array<long>"
    )


def chosen_paths(sets: DataFrame, runs: int) -> DataFrame:
    """(id, bucket): items that share a path of sampled tokens.

    Each run splits all ``sets`` (id, tokens) on ``BRANCHES`` tokens, and every bucket with
    more than ``SMALL_BUCKET`` items again on tokens that its path selects. A bucket of near
    copies, which no token splits, stays as it is.
    """

    def split(path: Column) -> Column:
        at = [F.pmod(F.xxhash64(path) + F.lit(b * (TOKENS // BRANCHES)), F.lit(TOKENS)).cast("int") for b in range(BRANCHES)]
        return F.explode(F.array(*[F.xxhash64(path, a, F.get("tokens", a)) for a in at]))

    nodes = sets.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(runs)))).select("id", split(F.col("run")).alias("bucket"))
    done = []
    while True:
        nodes = stored(nodes)
        sizes = stored(nodes.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        large = sizes.where(F.col("n") > SMALL_BUCKET)
        if large.isEmpty():
            done.append(nodes.join(sizes, "bucket").select("id", "bucket"))
            return reduce(DataFrame.union, done)
        children = stored(nodes.join(large, "bucket").join(sets, "id").select("id", "bucket", "n", split(F.col("bucket")).alias("child")))
        most = children.groupBy("bucket", "n", "child").agg(F.count(F.lit(1)).alias("m")).groupBy("bucket", "n").agg(F.max("m").alias("m"))
        copies = stored(most.where(F.col("m") >= COPIES_SHARE * F.col("n")).select("bucket"))
        final = sizes.where(F.col("n") <= SMALL_BUCKET).select("bucket").union(copies)
        done.append(nodes.join(final, "bucket").select("id", "bucket"))
        nodes = children.join(copies, "bucket", "left_anti").select("id", F.col("child").alias("bucket"))


def _similar(threshold: float):
    """Compares items by the Jaccard index of their ``shingles``."""

    def compare(items: pa.Table):
        lists = items["shingles"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        sizes = np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        _, column, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        owner, column = owner[shared], column[shared]
        _, column = np.unique(column, return_inverse=True)

        def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            common = np.zeros((len(a), len(b)), np.float32)
            width, order = 4096, np.argsort(column, kind="stable")
            edges = np.searchsorted(column[order], np.arange(0, (column.max() if len(column) else -1) + width + 1, width))
            for lo, hi, first in zip(edges[:-1], edges[1:], range(0, 2**62, width)):
                has = np.zeros((len(sizes), width), np.float32)
                has[owner[order[lo:hi]], column[order[lo:hi]] - first] = 1
                common += has[a] @ has[b].T
            # Counts are whole numbers below 2**24, so they are exact.
            return common >= threshold * (sizes[a][:, None] + sizes[b][None, :] - common.astype(np.float64)) - 1e-9

        return similar

    return compare


def similar_documents(docs: DataFrame, n: int = SHINGLE, jaccard: float = MIN_JACCARD, recall: float = TARGET_RECALL) -> DataFrame:
    """(doc_id, class_id, group_id, n_links) for every document.

    Words are runs of letters and digits in lower case, and two documents are linked if the
    sets of their ``n``-word shingles have a Jaccard index of ``jaccard`` or more. Documents
    with equal sets are one class, named by its smallest id; only classes are compared with
    each other. ``n_links`` counts all documents linked to a document, copies included, and
    ``group_id`` is the smallest id that links lead to. Documents without words, and null
    texts, link with nothing. Repeated rows count as copies of each other.
    A pair at the threshold is missed with a probability of 1 - ``recall`` at most, pairs
    above it more rarely.
    """
    sets = stored(token_table(docs, n))
    key = ["set_a", "set_b", "size"]
    classes = stored(sets.groupBy(*key).agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("weight"), F.min("tokens").alias("tokens")))
    items = classes.select(F.col("class_id").alias("id"), "tokens")
    paths = stored(chosen_paths(items, runs_needed(jaccard, recall)))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for _, s in _sets(batch, n)]
            offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate(sets)) if sets else pa.array([], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["weight"], batch["buckets"], lists], ["id", "weight", "buckets", "shingles"])

    known = classes.select(F.col("class_id").alias("id"), "weight", "size")
    candidates = shared_buckets(paths.join(known, "id").select("id", "bucket", "size")).join(known.drop("size"), "id")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(candidates, "id").dropDuplicates(["id"])
    content = texts.select("id", "weight", "buckets", "text").mapInArrow(
        shingles, "id long, weight long, buckets array<struct<bucket:long,blocks:int>>, shingles array<long>"
    )
    links = stored(linked_pairs(content, _similar(jaccard)))
    groups = components(links.select("id", "root"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        classes.join(counts, F.col("class_id") == counts["id"], "left").drop("id")
        .join(groups, F.col("class_id") == groups["id"], "left")
        .select(*key, "class_id", F.coalesce("component", "class_id").alias("group_id"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    )
    per_doc = sets.select("id", *key).join(found, key).select("id", "class_id", "group_id", "n_links").dropDuplicates(["id"])
    return docs.select("doc_id").join(per_doc, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without those that a document with a smaller id, and similar to them, stands for."""
    groups = similar_documents(docs)
    dropped = stored(groups.where("group_id < doc_id").select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def similar_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes, groups and numbers of links of all documents."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
