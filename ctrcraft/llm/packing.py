"""Packing tokenised documents into as few sequences of a fixed length as possible."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ctrcraft.llm.numbering import numbered
from ctrcraft.sources.workspace import stored

CAPACITY = 4096
# Id that ends every document.
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
# Distinct words whose ids a task remembers.
REMEMBERED = 300_000


class WordIds(dict):
    """Token ids of words, as little-endian bytes, for vocabularies that tokenise words alone.

    The ids of a text are those of its words between ASCII white space, one after the other,
    as the vocabulary drops white space and case, and joins nothing across words. So each
    distinct word is tokenised once. Words in Latin letters skip the tokenizer's general
    normalising and splitting, which take most of its time: there they come down to the pattern
    below, and the parts that it gives are remembered like words.
    """

    parts = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[0-9²³¹¼½¾]|(?:[^\w\x85\xa0]|_)+")
    beyond_latin = re.compile(r"[^\x00-\u024f]|<\|")

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        # The vocabulary writes every byte as a visible character.
        shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.signs = {c: shown(chr(c))[0][0] for c in range(0x250)}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        lowered = text.lower()
        if self.beyond_latin.search(lowered):
            ids = self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif (parts := self.parts.findall(lowered)) == [text]:
            ids = self._packed([t.id for t in self.tokenizer.model.tokenize(text.translate(self.signs))])
        else:
            ids = b"".join([self[p.encode()] for p in parts])
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def of_text(self, text: str | None) -> bytes:
        data = (text or "").encode()
        # Names of special tokens keep their case.
        return b"".join(map(self.__getitem__, (data if b"<|" in data else data.lower()).split()))


_loaded: dict[str, WordIds] = {}


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents longer than ``capacity`` tokens are cut."""
    end = struct.pack("<I", END_ID)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept for the next partitions of the same worker.
        words = _loaded.get(vocabulary) or _loaded.setdefault(vocabulary, WordIds(vocabulary))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = words.of_text(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """(length, copies) of available lengths that fill ``room`` as far as any choice can.

    Bit s of ``reach`` says whether some choice adds up to s. Adding k copies of a length
    shifts the bits by k times the length; k runs through 1, 2, 4, ... so that any number up to
    the available one can be made. The steps are kept to read the choice back.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, k = min(counts[length], room // length), 1
        while left > 0 and not reach >> room:
            k = min(k, left)
            steps.append((length, k, reach))
            reach |= (reach << (k * length)) & mask
            left -= k
            k *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, k, before in reversed(steps):
        if not before >> total & 1:
            total -= k * length
            chosen[length] = chosen.get(length, 0) + k
    return list(chosen.items())


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """(number of equal bins, [(length, copies), ...]) that together hold ``counts``.

    Each bin starts with the longest piece left and gets the fullest combination of the others
    that fits. The same combination is used for as many bins as the counts allow, so the
    number of steps depends on the number of distinct lengths and not on that of pieces.
    """
    counts, bins = {k: n for k, n in counts.items() if n}, []
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        content = dict(fullest({k: n for k, n in rest.items() if n}, capacity - longest))
        content[longest] = content.get(longest, 0) + 1
        times = min(counts[k] // copies for k, copies in content.items())
        bins.append((times, sorted(content.items(), reverse=True)))
        for k, copies in content.items():
            counts[k] -= times * copies
            if not counts[k]:
                del counts[k]
    return bins


def packed(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of ``docs``.

    A document is its token ids and one that ends it; a null text is empty. Only documents
    longer than ``capacity`` are cut, into pieces of that length and a rest. Bins are planned
    from the number of pieces of each length, at most ``capacity`` figures however many
    documents there are. Pieces of a length are numbered and take their places in the plan in
    that order. Repeated rows are packed as often as they occur.
    """
    cut = stored(pieces(docs, vocabulary, capacity))
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for times, content in plan_bins(counts, capacity):
        offset = 0
        for length, copies in content:
            slots.append((length << 40 | taken[length], sequence, copies, offset))
            taken[length] += times * copies
            offset += copies * length
        sequence += times
    first, bins, copies, offsets = np.array(sorted(slots) or [(0, 0, 1, 0)], np.int64).T

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            key = length << 40 | number
            at = np.searchsorted(first, key, side="right") - 1
            nth = key - first[at]
            columns = [pa.array(bins[at] + nth // copies[at]), pa.array(offsets[at] + nth % copies[at] * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbers = numbered(cut, ["length"], ["doc_id", "piece"], "number")
    return numbers.mapInArrow(
        placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packed(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
