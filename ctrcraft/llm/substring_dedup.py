"""Removing passages that repeat text of earlier documents, word for word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ctrcraft.llm.words import AS_IS, NOT_SPACE, Words, blocks

# Words in the shortest passage that counts as repeated.
LENGTH = 13
# Windows gathered in a task before they are compared and handed on.
GATHERED = 1_000_000

# ``start`` is the window's first word, or -1 - start if the window is known to be repeated.
WINDOWS = "key long, doc_id long, start int"


def _anchors(words: Words, length: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``length`` words that stand for all windows of ``span`` words around them.

    Of the short windows inside each long one, the one with the smallest hash is taken. Two
    equal long windows so have the same anchor at the same place. Returns the anchor of every
    long window and the hashes of the short ones.
    """
    short, _ = words.windows(length)
    n = len(words.hash) - span + 1
    if n <= 0:
        return np.empty(0, np.int64), short
    choices = np.lib.stride_tricks.sliding_window_view(short, span - length + 1)[:n]
    return np.arange(n) + choices.argmin(axis=1), short


def _known(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which rows repeat the key of a document with a smaller id."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    least = np.repeat(docs[first], np.diff([*first, len(keys)]))
    known = np.empty(len(keys), bool)
    known[order] = docs > least
    return known


def _combined(parts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], both_ends: bool) -> Iterator[pa.RecordBatch]:
    """Windows (key, doc_id, start) with those already known to repeat marked as such.

    Of a key that many documents share, only the rows of the smallest id go on unmarked, so
    that no task after the shuffle gets a row from each document. With ``both_ends``, these
    rows are marked too if another document in the same lot has the key.
    """

    def flush() -> Iterator[pa.RecordBatch]:
        keys, docs, starts = (np.concatenate(x) for x in zip(*held, strict=True))
        known = _known(keys, docs)
        rows = [(keys, docs, starts, known)]
        if both_ends and known.any():
            again = np.isin(keys, keys[known]) & ~known
            rows.append((keys[again], docs[again], starts[again], np.ones(again.sum(), bool)))
        for k, d, s, r in rows:
            # Marked rows need no partner: their key is free to spread them.
            k = np.where(r, d * 1_000_003 + s, k.view(np.int64))
            s = np.where(r, -1 - s, s).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(d), pa.array(s)], ["key", "doc_id", "start"])

    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= GATHERED:
            yield from flush()
            held, n = [], 0
    if held:
        yield from flush()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, int, Words]]:
    for batch in batches:
        # Documents without an id come last, so none is taken for the origin of a passage.
        ids = pc.fill_null(batch["doc_id"], 2**63 - 1).to_numpy()
        for first, data, offsets in blocks(batch["text"]):
            yield batch, ids, first, Words(data, offsets, NOT_SPACE, AS_IS)


def _half_windows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for _, ids, first, words in _texts(batches):
                at, short = _anchors(words, (length + 1) // 2, length)
                _, inside = words.windows(length)
                at = np.unique(at[inside])
                text = words.text[at]
                yield short[at], ids[first + text], at - words.first[text]

        yield from _combined(parts(), both_ends=True)

    return run


def _full_windows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch, ids, first, words in _texts(batches):
                lists = batch["starts"].slice(first, len(words.first) - 1)
                owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                repeated = np.zeros(len(words.hash) + 1, bool)
                at = words.first[owner] + lists.flatten().to_numpy()
                repeated[at[at < words.first[owner + 1]]] = True
                at, _ = _anchors(words, (length + 1) // 2, length)
                full, inside = words.windows(length)
                kept = np.flatnonzero(inside & repeated[at]) if len(full) else np.empty(0, np.int64)
                text = words.text[kept]
                yield full[kept], ids[first + text], kept - words.first[text]

        yield from _combined(parts(), both_ends=False)

    return run


def _kept_words(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for first, data, offsets in blocks(batch["text"]):
                words = Words(data, offsets, NOT_SPACE, AS_IS)
                raw = data.tobytes()
                for i in range(len(offsets) - 1):
                    a, b = words.first[i], words.first[i + 1]
                    starts = batch["starts"][first + i].values
                    keep = np.ones(b - a, bool)
                    if starts is not None and len(starts):
                        change = np.zeros(b - a + 1, np.int32)
                        s = np.unique(starts.to_numpy())
                        s = s[s + length <= b - a]
                        change[s] += 1
                        change[s + length] -= 1
                        keep = np.cumsum(change[:-1]) == 0
                    spans = zip(words.start[a:b][keep].tolist(), words.end[a:b][keep].tolist(), strict=True)
                    kept.append(b" ".join([raw[x:y] for x, y in spans]).decode())
                    counts.append(b - a)
                    removed.append(b - a - int(keep.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(counts, np.int64)), pa.array(np.array(removed, np.int64)), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return run


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every document without its repeated passages.

    Words lie between ASCII white space. A word goes if it is in a run of ``length`` words that
    also starts in a document with a smaller id; runs are judged on the input. ``kept`` has
    the other words, joined by one space. The search begins with windows of half the
    length: those found in one document alone rule out all longer ones, and only the others
    are extended to the full length and compared again. A null text has no words; documents
    with a null id keep all their words. Ids name documents: equal rows give equal results, and
    where texts differ under one id, a run found in one of them goes from the same place in all.
    """
    texts = docs.select("doc_id", "text")

    def repeats(windows: DataFrame, test: Callable[[WindowSpec], Column]) -> DataFrame:
        # Lots leave one row of a key each at most, so no key is large here.
        judged = windows.withColumn("_repeated", (F.col("start") < 0) | test(Window.partitionBy("key")))
        start = F.when(F.col("start") < 0, -1 - F.col("start")).otherwise(F.col("start"))
        return judged.where("_repeated").groupBy("doc_id").agg(F.collect_set(start).alias("starts"))

    half = repeats(texts.mapInArrow(_half_windows(length), WINDOWS), lambda w: F.min("doc_id").over(w) < F.max("doc_id").over(w))
    # Both joins take all texts by their ids, so that Spark deals the texts out only once.
    full = repeats(
        texts.join(half, "doc_id", "left").mapInArrow(_full_windows(length), WINDOWS),
        lambda w: F.col("doc_id") > F.min("doc_id").over(w),
    )
    return texts.join(full, "doc_id", "left").mapInArrow(
        _kept_words(length), "doc_id long, n_words long, n_removed long, kept string"
    )


def documents_without_repeats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of repeated words in all documents, and a digest of the words that stay."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
