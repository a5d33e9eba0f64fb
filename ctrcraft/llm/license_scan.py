"""Finding licence phrases and notices by votes of word pairs on offset diagonals."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrcraft.llm.words import ALPHANUMERIC, word_count

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence, with its label. They count where all words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Longer names and notices, found also with a few words changed, added or left out.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "creative commons attribution": "cc-by",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
}
# Words in a rolling gram: the shortest phrases have two.
GRAM = 2
# A span must hold more than this share of a notice's grams.
MIN_COVERAGE = 0.8
# Diagonals that lie at most so many words apart are one span, as with "under the terms of the".
MAX_SHIFT = 3
# Words that tell similar notices apart. A version 2.0 is often written as 2, so 0 is none of them.
TELLING = r"^([1-9][0-9]*|nc|nd|sa|lesser|affero)$"


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    # The Kelvin sign is the one other character whose lower case is an ASCII letter.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("�")))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _grams(words: Column) -> Column:
    return F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, GRAM)]))


def _template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per gram of each template: its hash, the template and the place in it."""
    rows = [
        (t, label, exact, i, *words[i : i + GRAM], len(words) - GRAM + 1, " ".join(w for w in words if re.match(TELLING, w)))
        for exact, templates in ((True, phrases), (False, notices))
        for t, label in templates.items()
        for words in [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)]
        for i in range(len(words) - GRAM + 1)
    ]
    columns = ["template", "label", "exact", "place", *[f"w{j}" for j in range(GRAM)], "n_grams", "telling"]
    types = "template string, label string, exact boolean, place int, " + ", ".join(f"w{j} string" for j in range(GRAM)) + ", n_grams int, telling string"
    return spark.createDataFrame(rows, types).select(
        *[c for c in columns if not c.startswith("w")], F.xxhash64(*[f"w{j}" for j in range(GRAM)]).alias("gram")
    )


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Spans of ``docs`` that match a template: doc_id, text_hash, template, label, exact, start, score.

    The hashes of all rolling word pairs are joined to the pairs of the templates. A pair
    at word p of a document and word t of a template votes for the diagonal p - t. A
    phrase is found where one diagonal has all its pairs. For notices, diagonals close to
    each other are merged, as added or missing words shift them, and a span stands if its
    pairs cover more than 80% of the template; ``score`` is that share. As one missing pair may
    be what names the licence, the words of the span that tell licences apart must also be
    those of the template, in the same order. Templates are an argument of a few hundred
    rows, so they are sent to every task.
    """
    templates = _template_grams(docs.sparkSession, phrases, notices)
    # The words are a column of their own, as the grams read them over and over.
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    grams = split.select("doc_id", "text_hash", F.posexplode(_grams(F.col("words"))).alias("at", "gram"))
    votes = (
        grams.join(F.broadcast(templates), "gram")
        .groupBy("doc_id", "text_hash", "template", "label", "exact", "n_grams", "telling", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"))
    )
    found = votes.where("exact and size(places) = n_grams").select(
        "doc_id", "text_hash", "template", "label", "exact", F.col("diagonal").alias("start"), F.lit(1.0).alias("score")
    )
    template = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    merged = (
        votes.where("not exact")
        .withColumn("_new", (F.col("diagonal") - F.lag("diagonal", 1, -(2**30)).over(template) > MAX_SHIFT).cast("int"))
        .withColumn("_span", F.sum("_new").over(template))
        .groupBy("doc_id", "text_hash", "template", "label", "exact", "n_grams", "telling", "_span")
        .agg(F.min("diagonal").alias("start"), F.min(F.col("diagonal") + F.array_min("places")).alias("_first"), F.max("diagonal").alias("_shifted"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("_covered"))
        .withColumn("score", F.col("_covered") / F.col("n_grams"))
        .where(F.col("score") > MIN_COVERAGE)
    )
    numbered = F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word")))
    told = split.select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.filter(numbered, lambda x: x["word"].rlike(TELLING)).alias("_told")
    ).where(F.size("_told") > 0).dropDuplicates(["_id", "_hash"])
    # A word may have been added before the last one of the notice.
    end = F.col("_shifted") + F.col("n_grams") + GRAM - 1 + MAX_SHIFT
    inside = F.filter(F.coalesce("_told", F.array()), lambda x: (x["at"] >= F.col("_first")) & (x["at"] < end))
    wanted = F.when(F.col("telling") == "", 0).otherwise(F.size(F.split("telling", " ")))
    same = F.concat_ws(" ", F.slice(F.transform(inside, lambda x: x["word"]), 1, wanted)) == F.col("telling")
    verified = (
        merged.join(told, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
        .where(same)
        .select("doc_id", "text_hash", "template", "label", "exact", F.greatest("start", F.lit(0)).alias("start"), "score")
    )
    return found.unionByName(verified)


def licenses(docs: DataFrame) -> DataFrame:
    """Licence labels of every document.

    Returns doc_id, n_words, n_base (places of the phrases), first_word and last_word (the
    smallest and largest word at which one starts, or null), base_labels, labels (those of
    notices too) and score (the best span's share of its template, 0 without a span). A null
    text has no words. Repeated rows each get the labels of their text.
    """
    spans = license_spans(docs.select("doc_id", "text"))
    exact = F.when(F.col("exact"), F.col("start"))
    joined = lambda labels: F.concat_ws(",", F.array_sort(labels))
    per_doc = spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.count(exact).alias("n_base"),
        F.min(exact).cast("long").alias("first_word"),
        F.max(exact).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    counts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_count("text", ALPHANUMERIC).alias("n_words"))
    return counts.join(per_doc, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of all documents."""
    return licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
