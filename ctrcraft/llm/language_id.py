"""Telling the language of texts by how well each language's word pieces explain them."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ctrcraft.llm.words import AS_IS, NOT_SPACE, Words, blocks

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"

# Labelled texts that a language's pieces are counted in, chosen by a hash.
FIT_TEXTS = 400
# Added to every piece's count, and the probability of a byte that no piece explains.
SMOOTHING, BYTE_PROBABILITY = 0.1, 1e-7
# Probabilities are scaled back to 1 after so many bytes, which keeps those of long words in range.
RESCALE_BYTES = 16
# Words whose probabilities are worked out at once, and those a task remembers.
AT_ONCE, REMEMBERED = 4_000, 100_000


class PieceModel:
    """Probabilities of word pieces in several languages, for all segmentations of a word."""

    def __init__(self, languages: list[str], pieces: list[bytes], counts: np.ndarray) -> None:
        """``counts`` has a row for each piece and a column for each language."""
        self.languages = languages
        probabilities = (counts + SMOOTHING) / (counts.sum(axis=0) + SMOOTHING * len(counts))
        #: Bytes that occur in pieces are numbered from 1; others are 0 and lead nowhere.
        self.code = np.zeros(256, np.int64)
        used = np.unique(np.frombuffer(b"".join(pieces) or b" ", np.uint8))
        self.code[used] = np.arange(1, len(used) + 1)
        # A prefix tree: next_node[node, code], where node 0 is a dead end and 1 the root.
        nodes, self.longest = {b"": 1}, max(map(len, pieces), default=1)
        for p in pieces:
            for n in range(1, len(p) + 1):
                nodes.setdefault(p[:n], len(nodes) + 1)
        self.next_node = np.zeros((len(nodes) + 1, len(used) + 1), np.int32)
        for prefix, node in nodes.items():
            if prefix:
                self.next_node[nodes[prefix[:-1]], self.code[prefix[-1]]] = node
        self.probability = np.zeros((len(nodes) + 1, len(languages)))
        self.probability[[nodes[p] for p in pieces]] = probabilities
        self.known = np.empty(0, np.uint64), np.empty((0, len(languages)))

    def word_scores(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language, summed over all segmentations.

        The forward algorithm: what leads up to a byte, times each piece that begins there, is
        added to where that piece ends. It runs on all words at once, longest first, so
        those that still have a byte at a place are the first rows. Only as many places are
        kept as a piece can span, so words may be of any length.
        """
        order = np.argsort(-length, kind="stable")
        # A blank stands for the beginning of a word.
        start, length = start[order] - 1, length[order] + 1
        width, ring = int(length[0]), self.longest + 1
        forward = np.zeros((ring, len(start), len(self.languages)))
        forward[0] = 1
        scale = np.zeros(forward.shape[1:])
        scores = np.empty_like(scale)
        reaching = np.searchsorted(-length, -np.arange(width + 2), side="right")
        for here in range(width + 1):
            upto, now = reaching[here + 1], forward[here % ring]
            ending = slice(upto, reaching[here])
            scores[order[ending]] = np.log(now[ending]) + scale[ending]
            if here % RESCALE_BYTES == RESCALE_BYTES - 1:
                scale[:upto] += np.log(now[:upto])
                forward[:, :upto] /= now[:upto].copy()
            rows, node = np.arange(upto), np.ones(upto, np.int32)
            forward[(here + 1) % ring, :upto] += now[:upto] * BYTE_PROBABILITY
            for n in range(min(self.longest, width - here)):
                still = np.searchsorted(rows, reaching[here + n + 1])
                rows, node = rows[:still], node[:still]
                code = self.code[data[start[rows] + here + n]] if here + n else self.code[ord(" ")]
                node = self.next_node[node, code]
                rows, node = rows[node > 0], node[node > 0]
                if not len(rows):
                    break
                forward[(here + n + 1) % ring, rows] += now[rows] * self.probability[node]
            now[:] = 0
        return scores

    def text_scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log-probability of each text in each language; every distinct word is scored once."""
        words = Words(data, offsets, NOT_SPACE, AS_IS)
        start, length, key, text = words.start, words.end - words.start, words.hash, words.text
        keys, first, which = np.unique(key, return_index=True, return_inverse=True)
        scores = np.empty((len(keys), len(self.languages)))
        known, remembered = self.known
        at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
        old = known[at] == keys if len(known) else np.zeros(len(keys), bool)
        scores[old] = remembered[at[old]]
        new = np.flatnonzero(~old)
        new = new[np.argsort(-length[first[new]], kind="stable")]
        for i in range(0, len(new), AT_ONCE):
            some = new[i : i + AT_ONCE]
            scores[some] = self.word_scores(data, start[first[some]], length[first[some]])
        if len(known) + len(new) <= REMEMBERED and len(new):
            merged = np.concatenate([known, keys[new]])
            order = np.argsort(merged, kind="stable")
            self.known = merged[order], np.concatenate([remembered, scores[new]])[order]
        upto = np.zeros((len(key) + 1, len(self.languages)))
        np.cumsum(scores[which], axis=0, out=upto[1:])
        edges = np.searchsorted(text, np.arange(len(offsets)))
        return upto[edges[1:]] - upto[edges[:-1]]


def fit(labelled: DataFrame, vocabulary: str, texts: int = FIT_TEXTS) -> PieceModel:
    """Piece probabilities of every language in ``labelled`` (doc_id, text, lang).

    Pieces are those of a public vocabulary. They are counted in the segmentations that the
    vocabulary's own rules give, in ``texts`` texts of each language at most, chosen by a hash
    of their ids. Pieces that no language uses are left out. Null labels and texts are skipped.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where("lang is not null and text is not null and doc_id is not null")
    # Only the smallest hashes are ranked: with many texts, about four times as many as wanted.
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("_all"))
    highest = F.least(F.lit(1.0), F.lit(4.0 * texts) / F.col("_all")) * F.lit(2.0**64) - F.lit(2.0**63)
    few = usable.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(F.xxhash64("doc_id").cast("double") <= highest)
    chosen = few.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= texts)
    # So many ids for each language at most, whatever the number of texts.
    sample = usable.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=vocabulary)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                pieces, counts = np.unique(np.array(model.encode(text), np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(pieces), pa.string()), pa.array(pieces), pa.array(counts)], ["lang", "piece", "n"])

    rows = sample.mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    model = SentencePieceProcessor(model_file=vocabulary)
    languages = sorted({r["lang"] for r in rows})
    ids = sorted({r["piece"] for r in rows if not (model.is_control(r["piece"]) or model.is_unknown(r["piece"]) or model.is_byte(r["piece"]))})
    counts = np.zeros((len(ids), len(languages)))
    place = {piece: i for i, piece in enumerate(ids)}
    for r in rows:
        if r["piece"] in place:
            counts[place[r["piece"]], languages.index(r["lang"])] = r["n"]
    return PieceModel(languages, [model.id_to_piece(i).replace("▁", " ").encode() for i in ids], counts)


def languages(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Adds lang_pred and score to ``docs``: the likeliest language of each whole text.

    ``score`` is its share of the probability of all languages, taken as equally common. Texts
    that are null or have no letter get ``und`` and 0, as do all texts if the model has no language.
    """
    if not model.languages:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, share = [np.empty(0, np.int64)], [np.empty(0)]
        for _, data, offsets in blocks(texts):
            scores = model.text_scores(data, offsets)
            best.append(scores.argmax(axis=1))
            share.append(1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1))
        names = pa.array(model.languages).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(share))], ["lang", "score"])

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("_found", predict("text"))
        .withColumn("lang_pred", F.when(known, F.col("_found.lang")).otherwise(UNKNOWN))
        .withColumn("score", F.when(known, F.col("_found.score")).otherwise(0.0))
        .drop("_found")
    )


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fitted_on(docs: DataFrame) -> PieceModel:
    """The model of the documents that aren't held out."""
    return fit(docs.where(~held_out("doc_id")), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def document_languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learnt from three quarters of their labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = languages(docs.select("doc_id", "text"), fitted_on(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
