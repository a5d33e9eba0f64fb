"""Finding secrets in text: known key formats, and strings that look random."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED, MIN_ACCESS_KEY = 6, 20

# Strings that are judged by their entropy, in windows. Long ones are read in pieces of 256,
# which overlap so that every window lies in one.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
WINDOW, PIECE = 20, 256
# Least entropy of a window, in bits per character, by the characters that the string has.
# The first class that fits decides.
MIN_ENTROPY = {
    r"^[0-9a-fA-F-]+$": 3.0,
    r"^[A-Za-z0-9]+$": 3.6,
    r"^[A-Za-z0-9+/_=-]+$": 3.8,
}
# Parts of ordinary paths and slugs: words, also with a number behind them, versions, numbers,
# ordinals and sizes, and UUIDs. Mixed parts need a whole word, as keys also come in short groups.
UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
PART = rf"(?:{UUID}|[A-Z]?[a-z]+|[A-Z]+|(?:[A-Z][a-z]+){{2,4}}|[A-Z]?[a-z]{{3,}}[0-9]{{1,4}}|[vV]?[0-9]{{1,8}}|[0-9]{{1,4}}(?:st|nd|rd|th|d|k|p|px))"
# Strings that are no secrets: plain words and names, numbers, rules, and paths of such parts.
# None of them steps back over a repeated group, which long strings would make too deep.
ALLOWED = (
    r"^[A-Za-z]+$",
    r"^[0-9+/_=-]+$",
    r"^[A-Za-z]++[+/_=-][A-Za-z+/_=-]*+$",
    r"^(?:[A-Za-z]++[/_-])++[0-9]{1,4}$",
    rf"^(?:[+/_=-]*+{PART}(?![A-Za-z0-9]))++[+/_=-]*+$",
)

KINDS = ("assign", "access", "hex", "entropy")


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, rank, end, kind, found) for the matches of ``pattern``, leftmost first.

    Starts and ends count code points. They follow from the lengths of the matches and of
    the text between them.
    """
    rank = KINDS.index(kind)
    kind_of = "array<struct<start:int,rank:int,end:int,kind:string,found:string>>"
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        match = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            F.coalesce(piece["found"], F.lit("")).alias("found"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(match)).alias("spans"))

    empty = F.array().cast(kind_of)
    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    # The last gap has no match after it.
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["found"] != "")).otherwise(empty)


def _count(text: Column, char: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, char, F.lit("")))


def _weight(n: Column) -> Column:
    """n * log2(n), which is 0 for 0 and 1."""
    return F.when(n > 1, n * F.log2(n)).otherwise(0.0)


def _random_part(found: Column, least: Column) -> Column:
    """(first, last) ends of the windows of ``found`` with an entropy of ``least`` or more, or nulls.

    A window with counts n of its characters has the entropy log2(WINDOW) - sum(n * log2(n))
    / WINDOW. As it moves on by one character, only the counts of the character that leaves
    and of the one that enters change, so the sum is carried along.
    """

    def step(state: Column, i: Column) -> Column:
        before = F.substring(found, F.greatest(i - WINDOW, F.lit(1)), F.least(i - 1, F.lit(WINDOW)))
        full = i > WINDOW
        leaves = _count(before, F.substring(before, 1, 1))
        kept = F.when(full, F.substring(before, 2, WINDOW - 1)).otherwise(before)
        enters = _count(kept, F.substring(found, i, F.lit(1)))
        total = (
            state["sum"]
            - F.when(full, _weight(leaves) - _weight(leaves - 1)).otherwise(0.0)
            + _weight(enters + 1) - _weight(enters)
        )
        high = (i >= WINDOW) & (F.lit(math.log2(WINDOW)) - total / WINDOW >= state["least"])
        return F.struct(
            state["least"].alias("least"),
            total.alias("sum"),
            F.when(high, F.coalesce(state["first"], i)).otherwise(state["first"]).alias("first"),
            F.when(high, i).otherwise(state["last"]).alias("last"),
        )

    nothing = F.lit(None).cast("int")
    start = F.struct(least.alias("least"), F.lit(0.0).alias("sum"), nothing.alias("first"), nothing.alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.length(found)), start, step)


def _random_strings(text: Column) -> Column:
    """Spans of the windows with high entropy in the candidate strings of ``text``."""
    suspects = F.filter(
        _matches(text, CANDIDATE, "entropy"),
        lambda s: ~F.coalesce(*[F.when(s["found"].rlike(p), F.lit(True)) for p in ALLOWED], F.lit(False)),
    )

    def narrowed(s: Column) -> Column:
        found = s["found"]
        least = F.coalesce(*[F.when(found.rlike(p), F.lit(bits)) for p, bits in MIN_ENTROPY.items()])
        places = F.sequence(F.lit(0), F.length(found) - WINDOW, F.lit(PIECE - WINDOW + 1))

        def ends(at: Column) -> Column:
            part = _random_part(F.substring(found, at + 1, F.lit(PIECE)), least)
            return F.array(at + part["first"], at + part["last"])

        # Nulls, of pieces without such a window, are left out of both.
        high = F.flatten(F.transform(places, ends))
        return F.struct(
            (s["start"] + F.array_min(high) - WINDOW).alias("start"), s["rank"].alias("rank"),
            (s["start"] + F.array_max(high)).alias("end"), s["kind"].alias("kind"), found.alias("found"),
        )

    return F.filter(F.transform(suspects, narrowed), lambda s: s["start"].isNotNull())


def secret_spans(docs: DataFrame) -> DataFrame:
    """Adds ``secrets``: array of (start, rank, end, kind, found), by start and then kind.

    ``assign`` is a value of six characters or more given to a name such as password,
    ``access`` an access key of 20 or more, ``hex`` a run of 24 or more hexadecimal digits, and
    ``entropy`` a part of any other string that looks random and isn't on the allow-list.
    Places count code points, with the end exclusive. A null text has no secrets.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned: Callable[[Column], Column] = lambda s: F.length(F.regexp_extract(s["found"], ASSIGNMENT, 2)) >= MIN_ASSIGNED
    spans = F.concat(
        F.filter(_matches(text, ASSIGNMENT, "assign"), assigned),
        F.filter(_matches(text, ACCESS_KEY, "access"), lambda s: F.length(s["found"]) >= MIN_ACCESS_KEY),
        _matches(text, HEX, "hex"),
        _random_strings(text),
    )
    return docs.withColumn("secrets", F.array_sort(spans))


def redacted(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping secrets get one.

    A null text stays null, and a text without secrets stays as it is.
    """

    def step(state: Column, s: Column) -> Column:
        inside = s["start"] < state["at"]
        gap = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(inside, state["done"]).otherwise(F.concat(state["done"], gap, F.lit(mask))).alias("done"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    masked = F.aggregate(
        "secrets", start, step, lambda s: F.concat(s["done"], F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    )
    text = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))
    # Whole rows are set aside, so that no column of theirs is taken for the spans found.
    rows = secret_spans(docs.select("text", F.struct("*").alias("_row")))
    return rows.select(*[(text if c == "text" else F.col("_row")[c]).alias(c) for c in docs.columns])


def document_secrets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, with a digest of those of known formats."""
    found = secret_spans(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
