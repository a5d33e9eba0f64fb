"""Aligning the tokens that two tokenizers cut the same texts into."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ctrcraft.sources.workspace import stored

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"

# How the byte-level vocabulary splits a text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of text aligned at once, passages learnt at once, and those that a task remembers.
CHARACTERS, AT_ONCE, REMEMBERED = 1_000_000, 20_000, 400_000
# Pairs of ids, the most frequent ones, whose counts go to every task.
FREQUENT_PAIRS = 500_000
# A pair of ids is the first times this, plus the second.
PAIR = 1 << 20


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the rising lists ``a`` and ``b`` of all numbers that are in both; their last ones are equal.

    The interval up to the last ones is divided at the common end nearest its middle, found by
    bisecting one list for the other's ends in turn, first onwards from the middle and then
    back from it. Both halves are divided in the same way, all intervals of a step at once,
    until none has a common end inside.
    """
    found = [(np.array([len(a) - 1]), np.array([len(b) - 1]))]
    # Ends a[i:j] and b[k:l] lie inside an interval.
    i, j, k, l = (np.array([x]) for x in (0, len(a) - 1, 0, len(b) - 1))
    while len(i):
        some = (i < j) & (k < l)
        i, j, k, l = i[some], j[some], k[some], l[some]
        cut_a, cut_b = np.full(len(i), -1), np.full(len(i), -1)
        middle = (i + j) // 2
        for onwards in (True, False):
            live = np.flatnonzero(cut_a < 0)
            x = middle[live] if onwards else middle[live] - 1
            while len(live):
                inside = (x < j[live]) & (x >= i[live])
                live, x = live[inside], x[inside]
                y = np.searchsorted(b, a[x]) if onwards else np.searchsorted(b, a[x], side="right") - 1
                inside = (y < l[live]) & (y >= k[live])
                live, x, y = live[inside], x[inside], y[inside]
                same = a[x] == b[y]
                cut_a[live[same]], cut_b[live[same]] = x[same], y[same]
                live, y = live[~same], y[~same]
                x = np.searchsorted(a, b[y]) if onwards else np.searchsorted(a, b[y], side="right") - 1
        cut = cut_a >= 0
        i, j, k, l, cut_a, cut_b = (v[cut] for v in (i, j, k, l, cut_a, cut_b))
        found.append((cut_a, cut_b))
        i, j = np.concatenate([i, cut_a + 1]), np.concatenate([cut_a, j])
        k, l = np.concatenate([k, cut_b + 1]), np.concatenate([cut_b, l])
    return tuple(np.sort(np.concatenate(ends)) for ends in zip(*found, strict=True))


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... so many times as count[i] says, one after the other."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class Aligner:
    """Aligned tokens of texts; each distinct passage between blanks is worked out once.

    Both vocabularies begin a new token at a single blank after a character that is no white
    space, and join nothing across it. It is a shared cut, so a text's groups are those of
    its passages, one after the other.
    """

    passages = re.compile(r"(?<=\S) (?!\Z)")

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str) -> None:
        with open(byte_vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_file=piece_vocabulary)
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(ranks.values())] = [len(token) for token in ranks]
        names = [(i, self.pieces.id_to_piece(i)) for i in range(len(self.pieces))]
        self.b_size = np.array([1 if self.pieces.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in names])
        #: Ids as text, with what follows them.
        self.text = [f"{i}{mark}" for i in range(max(len(self.a_size), len(names))) for mark in ",|;"]
        self.text_size = np.array([len(t) for t in self.text])
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        #: Per passage: tokens of both kinds, groups and links; -1 tokens if its bytes aren't kept.
        self.sizes = np.zeros((0, 4), np.int64)
        self.shown: list[str] = []
        #: Linked pairs of ids of all passages, and where each passage's begin.
        self.pairs, self.edges = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def learn(self, passages: list[str]) -> None:
        """Aligns passages that aren't known yet, many of them as one text."""
        alone = [p for p in passages if p[-1].isspace() or "▁" in p]
        joined = [p for p in passages if not (p[-1].isspace() or "▁" in p)] if alone else passages
        for i in range(0, len(joined), AT_ONCE):
            self._learn(joined[i : i + AT_ONCE])
        for p in alone:
            self._learn([p])

    def _learn(self, passages: list[str]) -> None:
        text = " ".join(passages)
        a, b = np.array(self.bytes.encode_ordinary(f" {text}")), np.array(self.pieces.encode(text))
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        self.known.update(zip(passages, range(len(self.shown), len(self.shown) + len(passages)), strict=True))
        if a_ends[-1] != b_ends[-1] or "▁" in text:
            # Bytes aren't kept: only a passage on its own gets here.
            self.sizes = np.concatenate([self.sizes, [[-1, 0, 0, 0]]])
            self.shown.append("")
            self.edges = np.append(self.edges, self.edges[-1])
            return
        last_a, last_b = common_ends(a_ends, b_ends)
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        first_a, first_b = last_a + 1 - n_a, last_b + 1 - n_b
        links = n_a * n_b
        # The tokens of a group: those of A, then those of B, each with the mark after it.
        marks = [np.zeros(len(x), np.int64) for x in (a, b)]
        marks[0][last_a], marks[1][last_b] = 1, 2
        place = [np.arange(len(x)) + np.repeat(y, n) for x, y, n in ((a, first_b, n_a), (b, last_a + 1, n_b))]
        line = np.empty(len(a) + len(b), np.int64)
        line[place[0]], line[place[1]] = 3 * a + marks[0], 3 * b + marks[1]
        whole = "".join(map(self.text.__getitem__, line.tolist()))
        upto = np.concatenate([[0], np.cumsum(self.text_size[line])])
        # Groups up to the end of each passage.
        sizes = np.array([len(p.encode()) + 1 for p in passages])
        groups = np.searchsorted(a_ends[last_a], np.cumsum(sizes)) + 1
        ends = upto[(last_a + last_b + 2)[groups - 1]].tolist()
        self.shown += [whole[x : y - 1] for x, y in zip([0, *ends[:-1]], ends, strict=True)]
        totals = np.stack([last_a[groups - 1] + 1, last_b[groups - 1] + 1, groups, np.cumsum(links)[groups - 1]], axis=1)
        self.sizes = np.concatenate([self.sizes, np.diff(totals, axis=0, prepend=0)])
        of_a = _spread(np.repeat(first_a, n_b), np.repeat(n_a, n_b))
        of_b = np.repeat(_spread(first_b, n_b), np.repeat(n_a, n_b))
        self.pairs = np.concatenate([self.pairs, a[of_a] * PAIR + b[of_b]])
        self.edges = np.concatenate([self.edges, self.edges[-1] + totals[:, 3]])

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """(n_a, n_b, n_groups, n_links, groups, pairs, times) of each text."""
        parts = [self.passages.split(t) if t else [] for t in texts]
        wanted = {p for text in parts for p in text}
        new = [p for p in wanted if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.clear()
            new = list(wanted)
        if new:
            self.learn(new)
        for text in parts:
            at = list(map(self.known.__getitem__, text))
            sizes = self.sizes[at]
            if not at or sizes[:, 0].min() < 0:
                yield 0, 0, 0, 0, "", [], []
                continue
            distinct, times = np.unique(at, return_counts=True)
            count = self.edges[distinct + 1] - self.edges[distinct]
            pairs, which = np.unique(self.pairs[_spread(self.edges[distinct], count)], return_inverse=True)
            times = np.bincount(which, np.repeat(times, count)).astype(np.int64)
            yield *sizes.sum(axis=0).tolist(), ";".join(map(self.shown.__getitem__, at)), pairs, times


_loaded: dict[tuple[str, str], Aligner] = {}

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def aligned(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, digest: bool = False) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times): how the tokens of two vocabularies correspond.

    Vocabulary A is byte-level and gets a blank before the text, B sets one itself. Where a token
    of both ends at the same byte, a group ends. ``groups`` lists them as
    ``a1,a2|b1;a3|b2,b3`` in order, ``pairs`` each pair of ids within a group (A times 2^20, plus B) and
    ``times`` how often it occurs. With ``digest``, the SHA-256 of ``groups`` stands in its place. Texts that are null, empty or not kept byte for byte by a
    vocabulary have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = byte_vocabulary, piece_vocabulary
        # Kept for the next partitions of the same worker.
        aligner = _loaded.get(key) or _loaded.setdefault(key, Aligner(*key))
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            part = size // CHARACTERS
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=-2)) if len(part) else []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                rows = list(aligner.align(batch["text"].slice(a, b - a).to_pylist()))
                if digest:
                    rows = [(*r[:4], r[4] and hashlib.sha256(r[4].encode()).hexdigest(), *r[5:]) for r in rows]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), *columns], ["doc_id", *_NAMES])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {ALIGNED}")


_NAMES = [c.split()[0] for c in ALIGNED.split(", ")]
_TYPES = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2


def link_strength(rows: DataFrame) -> DataFrame:
    """(row, n_best, count_sum) of ``rows`` (row, pairs, times): how common their pairs are in all of them.

    A pair counts in how many rows it occurs. ``count_sum`` adds this up over all links of a
    row, and ``n_best`` counts the links that no other pair with the same A id exceeds. The
    most frequent pairs go to every task; the others, none of them frequent, are joined.
    """
    each = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("_p")).select("row", F.col("_p.pairs").alias("pair"), F.col("_p.times").alias("times"))
    counts = stored(each.groupBy("pair").agg(F.count(F.lit(1)).alias("n")))
    a = F.floor(F.col("pair") / PAIR)
    # One row for each id of vocabulary A at most.
    most = counts.groupBy(a.alias("a")).agg(F.max("n").alias("most"))
    known = stored(counts.withColumn("a", a).join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    frequent = F.broadcast(stored(known.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS)))

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.col("best").cast("long") * F.col("times")).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))

    parts = summed(each.join(frequent, "pair")).union(summed(each.join(frequent, "pair", "left_anti").join(known, "pair")))
    return parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every document.

    See :func:`aligned` and :func:`link_strength`. The digest is that of ``groups``, and empty for
    documents without tokens. Every row counts as a document, repeated ones too.
    """
    rows = aligned(docs, byte_vocabulary, piece_vocabulary, digest=True).withColumnRenamed("groups", "groups_sha256")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    strength = link_strength(rows.select("row", "pairs", "times"))
    return rows.drop("pairs", "times").join(strength, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )


def aligned_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return aligned_documents(docs, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))
