"""The best documents for each of many queries by the words they share, exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrcraft.llm.item_blocks import item_blocks
from ctrcraft.llm.words import ALPHANUMERIC, LOWER_CASE, Words, blocks
from ctrcraft.sources.workspace import stored

BEST = 50
# Items of one hierarchy, documents of one hierarchy, and children of a node.
ITEMS, DOCUMENTS, CHILDREN = 256, 1_024, 8
# Numbers in the table of a hierarchy's documents; with more terms it takes fewer documents.
CELLS = 2_000_000
# Parts of the documents that are ranked on their own first, so that no task ranks a result of every task.
PARTS = 64


def document_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): words of each document, and which of the sorted ``vocabulary`` occur how often."""

    @F.arrow_udf("struct<n:long,terms:array<int>,counts:array<int>>")
    def count(texts: pa.Array) -> pa.Array:
        sizes, found = [], []
        for first, data, offsets in blocks(texts):
            words = Words(data, offsets, ALPHANUMERIC, LOWER_CASE)
            place = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
            known = vocabulary[place] == words.hash
            pairs, times = np.unique((words.text[known] + first) * len(vocabulary) + place[known], return_counts=True)
            sizes.append(np.diff(words.first))
            found.append((pairs, times))
        pairs, times = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        edges = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32))) for x in (pairs % len(vocabulary), times)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes or [np.zeros(0, np.int64)])), *lists], ["n", "terms", "counts"])

    return docs.select("doc_id", count("text").alias("_t")).select("doc_id", "_t.*")


def _levels(leaves: np.ndarray) -> list[np.ndarray]:
    """Coordinate maxima of a hierarchy over ``leaves``, from its root to the leaves themselves."""
    levels = [leaves]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), CHILDREN)))
    return levels


class ItemHierarchy:
    """A hierarchy over items, with their best documents so far."""

    def __init__(self, terms: list[np.ndarray], numbers: np.ndarray, weight: np.ndarray, k: int) -> None:
        """``terms`` are the items' terms, and ``numbers`` the items' own numbers."""
        # Items whose weightiest terms are equal lie together, which keeps maxima low.
        by = sorted(range(len(terms)), key=lambda i: (int(terms[i][weight[terms[i]].argmax()]), i))
        self.numbers, self.k = numbers[by], k
        self.vocabulary = np.unique(np.concatenate(terms))
        table = np.zeros((len(terms), len(self.vocabulary)))
        for row, i in enumerate(by):
            at = np.searchsorted(self.vocabulary, terms[i])
            table[row, at] = weight[terms[i]]
        self.levels = _levels(table)
        self.scores = np.zeros((len(terms), k), np.int64)
        self.docs = np.full((len(terms), k), 2**63 - 1)

    def search(self, ids: np.ndarray, owner: np.ndarray, terms: np.ndarray, parts: np.ndarray) -> None:
        """Takes in documents ``ids``; document owner[i] has the term terms[i], worth parts[i] times its weight."""
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == terms
        owner, at, parts = owner[known], at[known], parts[known]
        size = int(np.clip(CELLS // len(self.vocabulary), CHILDREN, DOCUMENTS))
        for first in range(0, len(ids), size):
            a, b = np.searchsorted(owner, (first, first + size))
            if a < b:
                self._search(ids[first : first + size], owner[a:b] - first, at[a:b], parts[a:b])

    def _search(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray, parts: np.ndarray) -> None:
        table = np.zeros((len(ids), len(self.vocabulary)))
        table[owner, at] = parts
        # Documents that are worth most for the same term lie together.
        by = np.lexsort((ids, (table * self.levels[0][0]).argmax(axis=1)))
        ids, docs = ids[by], _levels(table[by])
        items = self.levels
        depth = max(len(items), len(docs))
        weakest = [self.scores[:, -1]]
        while len(weakest[0]) > 1:
            weakest.insert(0, np.minimum.reduceat(weakest[0], np.arange(0, len(weakest[0]), CHILDREN)))
        # Pairs of nodes still in question, from the roots; the shorter hierarchy waits at its root.
        live = np.ones((1, 1), bool)
        for level in range(depth):
            i, d = max(level - depth + len(items), 0), max(level - depth + len(docs), 0)
            if live.shape[0] < len(items[i]):
                live = np.repeat(live, CHILDREN, axis=0)[: len(items[i])]
            if live.shape[1] < len(docs[d]):
                live = np.repeat(live, CHILDREN, axis=1)[:, : len(docs[d])]
            rows, columns = np.flatnonzero(live.any(axis=1)), np.flatnonzero(live.any(axis=0))
            if not len(rows):
                return
            # Whole numbers below 2**53, so these bounds, and the scores at the leaves, are exact.
            bound = items[i][rows] @ docs[d][columns].T
            live[np.ix_(rows, columns)] &= (bound >= weakest[i][rows][:, None]) & (bound > 0)
        scores = np.zeros(live.shape, np.int64)
        scores[np.ix_(rows, columns)] = bound
        for row in np.flatnonzero(live.any(axis=1)):
            found = np.flatnonzero(live[row])
            score, doc = np.append(self.scores[row], scores[row, found]), np.append(self.docs[row], ids[found])
            best = np.lexsort((doc, -score))[: self.k]
            self.scores[row], self.docs[row] = score[best], doc[best]

    def results(self) -> Iterator[pa.RecordBatch]:
        """(item, doc_id, score) of the best documents."""
        row, place = np.nonzero(self.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(self.numbers[row]), pa.array(self.docs[row, place]), pa.array(self.scores[row, place])], ["item", "doc_id", "score"]
        )


def _searched(block: pa.Table, docs: DataFrame, k: int) -> DataFrame:
    """(item, doc_id, score): ``k`` documents or more for each item of ``block``, the best ones among them."""
    spark = docs.sparkSession
    items = []
    for _, data, offsets in blocks(block["text"].combine_chunks()):
        words = Words(data, offsets, ALPHANUMERIC, LOWER_CASE)
        items += [np.unique(words.hash[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    vocabulary = np.unique(np.concatenate(items))
    if not len(vocabulary):
        return spark.createDataFrame([], "item long, doc_id long, score long")
    vectors = stored(document_terms(docs, vocabulary))
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    held = np.zeros(len(vocabulary), np.int64)
    for r in vectors.select(F.explode("terms").alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect():
        held[r["t"]] = r["n"]
    weight = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    numbered = [(np.searchsorted(vocabulary, t), i) for i, t in enumerate(items) if len(t)]
    # Neighbours by their weightiest term share a hierarchy.
    numbered.sort(key=lambda x: (int(x[0][weight[x[0]].argmax()]), x[1]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [numbered[i : i + ITEMS] for i in range(0, len(numbered), ITEMS)]
        trees = [ItemHierarchy([t for t, _ in p], np.array([i for _, i in p]), weight, k) for p in parts]
        for batch in batches:
            lists = batch["terms"]
            edges = lists.offsets.to_numpy()
            owner = np.repeat(np.arange(len(lists)), np.diff(edges))
            times = batch["counts"].flatten().to_numpy().astype(np.int64)
            m = 50 + 50 * batch["n"].to_numpy() * total["docs"] // max(total["words"], 1)
            worth = 1_000_000_000 * times // (1000 * times + 20 * m[owner])
            for tree in trees:
                tree.search(batch["doc_id"].to_numpy(), owner, lists.flatten().to_numpy(), worth)
        for tree in trees:
            yield from tree.results()

    return vectors.where("n > 0").mapInArrow(search, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` highest-scoring documents of every item.

    Terms are runs of letters and digits in lower case. A term weighs 1000 times the logarithm
    of how rare it is, and adds more to a document's score the more often it occurs there and
    the shorter the document is, in whole numbers. Each task keeps hierarchies over the items and
    over the documents of a batch. A node holds the largest value of every coordinate below it,
    so the product of two nodes bounds all scores between them, and pairs that can't reach
    the weakest of the ``k`` scores of any item below are left out together. Equal scores rank by
    doc_id. Null and empty texts, and items without terms, are in no result; documents without an
    id are left out. Rows repeated in ``items`` count once, and rows that share an id but not
    their text are ranked each on its own.
    """
    spark, results = docs.sparkSession, []
    known = docs.select("doc_id", "text").where("doc_id is not null")
    for n, block in enumerate(item_blocks(items)):
        names = spark.createDataFrame(
            pa.table({"item": pa.array(range(len(block)), pa.int64()), "item_id": block["item_id"]})
        ).withColumn("block", F.lit(n))
        # A row for each item of a block, whose size is bounded.
        results.append(_searched(block, known, k).join(F.broadcast(names), "item"))
    if not results:
        none = F.lit(None).cast("long")
        return items.select("item_id", F.lit(1).alias("rank"), none.alias("doc_id"), none.alias("score")).where("false")
    order = [F.desc("score"), F.asc("doc_id")]
    part = Window.partitionBy("block", "item", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*order)
    whole = Window.partitionBy("block", "item").orderBy(*order)
    best = reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    return best.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def best_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return best_documents(docs, items)
