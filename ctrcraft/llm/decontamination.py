"""Finding passages of test items in training documents with suffix arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.llm.item_blocks import item_blocks
from ctrcraft.llm.words import ALPHANUMERIC, LOWER_CASE, Words, blocks, word_count
from ctrcraft.sources.workspace import stored

# Consecutive words of an item that make a document contaminated.
WINDOW = 10

OVERLAP = (
    "struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>,"
    "longest:struct<words:int,start:int,item_id:string,item_start:int>>"
)


def _expanded(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... so many times as count[i] says, one after the other."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class SuffixArray:
    """Suffixes of a sequence of word numbers, in the order of what follows.

    0 stands for a word that no item has, and for the end of a text; suffixes count up to
    there. Several words are packed into one key, which compares them all at once.
    """

    def __init__(self, numbers: np.ndarray, bits: int, longest: int) -> None:
        """Suffixes are told apart up to ``longest`` words."""
        self.bits, self.step = bits, 62 // bits
        padded = np.concatenate([numbers, np.zeros(self.step, np.int64)])
        self.keys, inside = np.zeros(len(numbers) + 1, np.int64), np.ones(len(numbers) + 1, bool)
        for i in range(self.step):
            word = padded[i : i + len(self.keys)]
            inside &= word > 0
            self.keys = (self.keys << bits) | np.where(inside, word, 0)
        starts = np.flatnonzero(numbers)
        self.order = starts[np.argsort(self.keys[starts], kind="stable")]
        self.first_keys = self.keys[self.order]
        self._sort_equal(longest)

    def _sort_equal(self, longest: int) -> None:
        """Orders suffixes with equal keys by the ranks of what follows, twice as far each time."""
        rank = np.searchsorted(self.first_keys, self.first_keys) + 1
        of_start = np.zeros(len(self.keys), np.int64)
        depth, word = self.step, (1 << self.bits) - 1
        again = self._in_groups(rank) & (self.first_keys & word > 0)
        while depth < longest and again.any():
            of_start[self.order] = rank
            at = np.flatnonzero(again)
            follows = of_start[np.minimum(self.order[at] + depth, len(of_start) - 1)]
            by = np.lexsort((follows, rank[at]))
            self.order[at], follows = self.order[at][by], follows[by]
            new = np.ones(len(at), bool)
            new[1:] = (rank[at][1:] != rank[at][:-1]) | (follows[1:] != follows[:-1])
            rank[at] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))] + 1
            again[at] = self._in_groups(rank[at]) & (follows > 0)
            depth *= 2

    @staticmethod
    def _in_groups(rank: np.ndarray) -> np.ndarray:
        same = np.zeros(len(rank) + 1, bool)
        same[1:-1] = rank[1:] == rank[:-1]
        return same[1:] | same[:-1]

    def _compared(self, at: np.ndarray, other: SuffixArray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Sign of the ``length`` words at ``at`` here against those at ``start`` in ``other``."""
        sign, live, depth, word = np.zeros(len(at), np.int64), np.arange(len(at)), 0, (1 << self.bits) - 1
        while len(live):
            left = length[live] - depth
            beyond = self.bits * np.maximum(self.step - left, 0)
            ours = self.keys[at[live] + depth] >> beyond
            difference = ours - (other.keys[start[live] + depth] >> beyond)
            sign[live] = np.sign(difference)
            live = live[(difference == 0) & (left > self.step) & (ours & word > 0)]
            depth += self.step
        return sign

    def search(self, other: SuffixArray, start: np.ndarray, length: np.ndarray, after: bool) -> np.ndarray:
        """How many suffixes come before the ``length`` words at ``start`` in ``other``, by binary search.

        With ``after``, those that begin with these words count too.
        """
        beyond = self.bits * np.maximum(self.step - length, 0)
        key = other.keys[start] >> beyond
        low = np.searchsorted(self.first_keys, key << beyond)
        high = np.searchsorted(self.first_keys, (key + 1) << beyond)
        if after:
            low = np.where(length <= self.step, high, low)
        else:
            high = np.where(length <= self.step, low, high)
        live = np.flatnonzero(low < high)
        while len(live):
            middle = (low[live] + high[live]) // 2
            sign = self._compared(self.order[middle], other, start[live], length[live])
            before = (sign < 0) | (after & (sign == 0))
            low[live[before]] = middle[before] + 1
            high[live[~before]] = middle[~before]
            live = live[low[live] < high[live]]
        return low

    def common(self, at: np.ndarray, other: SuffixArray, start: np.ndarray) -> np.ndarray:
        """Number of words that the suffixes at ``at`` here and at ``start`` in ``other`` have in common."""
        total, live, depth, word = np.zeros(len(at), np.int64), np.arange(len(at)), 0, (1 << self.bits) - 1
        while len(live):
            a, b = self.keys[at[live] + depth], other.keys[start[live] + depth]
            same = sum(((a ^ b) >> s == 0) & ((a >> s) & word > 0) for s in range(0, self.bits * self.step, self.bits))
            total[live] += same
            live = live[same == self.step]
            depth += self.step
        return total


class TestItems:
    """Words of test items, and the windows that a document must not hold."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.window = window
        self.names = np.array([str(i) if i is not None else "" for i in items["item_id"].to_pylist()], object)
        parts = [Words(data, offsets, ALPHANUMERIC, LOWER_CASE) for _, data, offsets in blocks(items["text"].combine_chunks())]
        sizes = np.concatenate([np.diff(p.first) for p in parts])
        hashes = np.concatenate([p.hash for p in parts])
        self.vocabulary = np.unique(hashes)
        self.bits = max(len(self.vocabulary).bit_length(), 1)
        #: Each item's words begin here, and one 0 follows them.
        self.first = np.cumsum(sizes + 1) - sizes - 1
        numbers = np.zeros(int(sizes.sum()) + len(sizes), np.int64)
        self.item = np.repeat(np.arange(len(sizes)), sizes + 1)
        numbers[_expanded(self.first, sizes)] = np.searchsorted(self.vocabulary, hashes) + 1
        self.longest = int(sizes.max())
        self.suffixes = SuffixArray(numbers, self.bits, self.longest)
        # A window begins at each word that has enough words after it; equal ones follow each other.
        length = np.minimum(sizes, window)
        starts = _expanded(self.first, np.where(sizes > 0, sizes - length + 1, 0))
        length = length[self.item[starts]]
        place = self.suffixes.search(self.suffixes, starts, length, after=False)
        by = np.lexsort((length, place))
        starts, length, place = starts[by], length[by], place[by]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(length) != 0) | (np.diff(place) != 0)])) if len(by) else by
        self.windows, self.lengths = starts[new], length[new]
        #: Items of each distinct window.
        self.members, self.member_edges = self.item[starts], np.append(new, len(starts))

    def numbered(self, words: Words) -> np.ndarray:
        """Numbers of a block's words, with a 0 after every text."""
        at = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        numbers = np.zeros(len(words.hash) + len(words.first) - 1, np.int64)
        numbers[np.arange(len(words.hash)) + words.text] = np.where(self.vocabulary[at] == words.hash, at + 1, 0)
        return numbers

    def found(self, texts: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """(start, window) of all occurrences of windows."""
        low = texts.search(self.suffixes, self.windows, self.lengths, after=False)
        high = texts.search(self.suffixes, self.windows, self.lengths, after=True)
        return texts.order[_expanded(low, high - low)], np.repeat(np.arange(len(low)), high - low)

    def longest_matches(self, texts: SuffixArray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(words, place in the items) of the longest match that begins at each place of the texts.

        It is with one of the two item suffixes that the place lies between.
        """
        place = self.suffixes.search(texts, at, np.full(len(at), self.longest), after=False)
        sides = [self.suffixes.order[np.clip(place - d, 0, len(self.suffixes.order) - 1)] for d in (0, 1)]
        words = [texts.common(at, self.suffixes, s) for s in sides]
        return np.maximum(*words), np.where(words[0] >= words[1], *sides)


def _overlaps(items: TestItems, texts: pa.Array, earlier: pa.Array | None) -> list[dict]:
    """What each text shares with ``items``, added to what was found ``earlier``."""
    results = []
    for first, data, offsets in blocks(texts):
        words = Words(data, offsets, ALPHANUMERIC, LOWER_CASE)
        suffixes = SuffixArray(items.numbered(words), items.bits, items.longest)
        begins = words.first[:-1] + np.arange(len(words.first) - 1)
        sizes = np.diff(words.first)
        new = [{"n_words": int(n), "spans": [], "items": [], "longest": None} for n in sizes]
        if earlier is not None:
            new = earlier.slice(first, len(new)).to_pylist()
        at, window = items.found(suffixes)
        by = np.argsort(at, kind="stable")
        at, window = at[by], window[by]
        text = np.searchsorted(begins, at, side="right") - 1
        edges = np.flatnonzero(np.concatenate([[True], np.diff(text) != 0, [True]])) if len(text) else [0]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            t = text[a]
            row, starts = new[t], at[a:b] - begins[t]
            cover = np.zeros(sizes[t] + 1, np.int32)
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + items.lengths[window[a:b]], -1)
            for s in row["spans"]:
                cover[s["start"]] += 1
                cover[s["end"]] -= 1
            turns = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False))
            row["spans"] = [{"start": x, "end": y} for x, y in turns.reshape(-1, 2).tolist()]
            seen = np.unique(window[a:b])
            members = items.members[_expanded(items.member_edges[seen], items.member_edges[seen + 1] - items.member_edges[seen])]
            row["items"] = sorted({*row["items"], *items.names[np.unique(members)]})
            length, place = items.lengths[window[a:b]], items.windows[window[a:b]]
            whole = length == items.window
            length[whole], place[whole] = items.longest_matches(suffixes, at[a:b][whole])
            best = int(length.argmax())
            if row["longest"] is None or length[best] > row["longest"]["words"]:
                item = items.item[place[best]]
                row["longest"] = {
                    "words": int(length[best]), "start": int(starts[best]),
                    "item_id": items.names[item], "item_start": int(place[best] - items.first[item]),
                }
        results += new
    return results


def _search(items: TestItems) -> Callable[..., Column]:
    @F.arrow_udf(OVERLAP)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return pa.array(_overlaps(items, texts, None if earlier.null_count else earlier), earlier.type)

    return search


def overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, overlap): every row of ``docs`` as a struct, and what its text shares with ``items`` (item_id, text).

    Words are runs of letters and digits in lower case. A window is ``window`` consecutive
    words of an item, or all words of a shorter one. Every block of documents gets a suffix
    array, in which all windows are found by binary search. ``spans`` are the runs of words
    (start, end exclusive) that windows cover, ``items`` the ids, as text, of the items they come
    from, and ``longest`` the longest passage that begins with a window, with its places in both.
    Null and empty texts share nothing. Rows repeated in ``items`` count once, rows with the
    same id and other texts as one item, and items without an id as one with an empty id.
    """
    nothing = F.struct(word_count("text", ALPHANUMERIC), F.array(), F.array(), F.lit(None)).cast(OVERLAP)
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = None
    for block in item_blocks(items):
        known = TestItems(block, window)
        if not known.longest:
            continue
        # A further block reads what the ones before found, and only one is held at a time.
        found = rows.withColumn("overlap", F.lit(None).cast(OVERLAP)) if found is None else stored(found)
        found = found.withColumn("overlap", _search(known)("text", "overlap"))
    return (rows.withColumn("overlap", nothing) if found is None else found).select("row", "overlap")


def uncontaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a window of an item."""
    return overlaps(docs, items, window).where("coalesce(size(overlap.spans), 0) < 1").select("row.*")


def contaminated_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents that repeat a passage of a benchmark item, and the items they come from."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    o = F.col("overlap")
    n_hit = F.aggregate(o["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return overlaps(docs.select("doc_id", "text"), items).select(
        "row.doc_id", o["n_words"].alias("n_words"), n_hit.alias("n_hit"), F.size(o["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(o["items"], ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        o["longest"].alias("longest"),
    )
