"""Labelled samples: id sets, quarantine, LIBSVM lines, sparse vectors and the split.

A sample is one impression with its label and nineteen encoded cells. All
per-sample work is a projection over the row (no shuffle); only the
per-(dt, sample_id) de-duplication shuffles, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrcraft.operators.dedupe import kept_rows, key_versions, single_rows
from ctrcraft.schema import SAMPLE_FEATURE_COLUMNS, SPLIT_SALT, SPLIT_THRESHOLD

SAMPLE_KEYS = ["dt", "sample_id"]


# A whole comma-separated entry made only of digits; the lookahead leaves the next
# comma for the next match, so every such entry of a cell is found in one pass.
NATURAL_ENTRY = r"(?:^|,)([0-9]+)(?=,|$)"


def cell_ids(cell) -> Column:
    """Ids of an encoded cell: entries that are non-negative base-10 integers, in order.

    One regular-expression pass per cell finds them; entries out of bigint range are
    skipped. A NULL cell gives an empty list.
    """
    c = cell if isinstance(cell, Column) else F.col(cell)
    found = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(NATURAL_ENTRY), F.lit(1))
    return F.filter(F.transform(found, lambda e: e.try_cast("bigint")), lambda x: x.isNotNull())


def id_set(columns: list[str] = SAMPLE_FEATURE_COLUMNS) -> Column:
    """Distinct ids of all the cells, ascending; '-1' and NULL cells add nothing."""
    return F.sort_array(F.array_distinct(F.flatten(F.array(*[F.coalesce(cell_ids(F.col(c)), F.array().cast("array<bigint>")) for c in columns]))))


def content_hash(samples: DataFrame) -> Column:
    """A 64-bit hash of everything but the key, nulls included: copies of a sample share it, differing rows don't."""
    others = [c for c in samples.columns if c not in SAMPLE_KEYS]
    return F.xxhash64(*others, *[F.col(c).isNull() for c in others])


def good_label() -> Column:
    return F.col("label").isNotNull() & F.col("label").isin(0, 1)


def accepted_samples(samples: DataFrame) -> DataFrame:
    """Distinct samples with a 0/1 label; every row of a conflicting (dt, sample_id) left out."""
    return single_rows(samples, SAMPLE_KEYS).where(good_label())


def sample_ids(samples: DataFrame, columns: list[str] = SAMPLE_FEATURE_COLUMNS) -> DataFrame:
    """(dt, sample_id, label, ids): one ascending id set per accepted sample.

    Rows are cut down to their ids and a hash before the shuffle; a sample whose rows differ has different hashes.
    """
    rows = samples.select(*SAMPLE_KEYS, "label", id_set(columns).alias("ids"), content_hash(samples).alias("_version"))
    per_sample = rows.groupBy(*SAMPLE_KEYS).agg(
        F.first("label").alias("label"), F.first("ids").alias("ids"), F.min("_version").alias("_lo"), F.max("_version").alias("_hi")
    )
    return per_sample.where((F.col("_lo") == F.col("_hi")) & good_label()).select(*SAMPLE_KEYS, F.col("label").cast("int").alias("label"), "ids")


def line_versions(samples: DataFrame) -> DataFrame:
    """:func:`ctrcraft.operators.dedupe.key_versions` of samples cut down to label and LIBSVM line."""
    rows = samples.select(*SAMPLE_KEYS, "label", libsvm_line(F.col("label"), id_set()).alias("line"), content_hash(samples).alias("version"))
    return key_versions(rows, SAMPLE_KEYS)


def quarantine_from_versions(versions: DataFrame) -> DataFrame:
    """The quarantine report from :func:`line_versions`."""
    lab = F.col("_row.label")
    reason = F.when(F.col("rows") >= 2, F.lit("conflict")).when(lab.isNull() | ~lab.isin(0, 1), F.lit("bad_label"))
    return versions.select(*SAMPLE_KEYS, reason.alias("reason"), "rows", "copies").where(F.col("reason").isNotNull())


def lines_from_versions(versions: DataFrame) -> DataFrame:
    """(dt, sample_id, label, line) of the accepted samples in :func:`line_versions`."""
    return kept_rows(versions, SAMPLE_KEYS).where(good_label()).select(*SAMPLE_KEYS, F.col("label").cast("int").alias("label"), "line")


def quarantine(samples: DataFrame) -> DataFrame:
    """(dt, sample_id, reason, rows, copies) for rejected samples.

    'conflict' when a (dt, sample_id) has two or more distinct rows, else 'bad_label'
    when its label is NULL or not 0/1. ``rows`` counts distinct rows, ``copies`` rows
    counting repeats.
    """
    distinct = samples.groupBy(*samples.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.groupBy(*SAMPLE_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_n").cast("bigint").alias("copies"),
        F.min("label").alias("_label"),
    )
    lab = F.col("_label")
    reason = (
        F.when(F.col("rows") >= 2, F.lit("conflict"))
        .when(lab.isNull() | ~lab.isin(0, 1), F.lit("bad_label"))
    )
    return per_key.select(*SAMPLE_KEYS, reason.alias("reason"), "rows", "copies").where(F.col("reason").isNotNull())


def libsvm_line(label: Column, ids: Column) -> Column:
    """``<label> <id+1>:1 ...`` with ids ascending; a sample without ids keeps the trailing space."""
    return F.concat(
        label.cast("string"), F.lit(" "),
        F.array_join(F.transform(ids, lambda i: F.concat((i + 1).cast("string"), F.lit(":1"))), " "),
    )


def libsvm_lines(ids: DataFrame) -> DataFrame:
    """(dt, sample_id, label, line) from :func:`sample_ids` output."""
    return ids.select("dt", "sample_id", "label", libsvm_line(F.col("label"), F.col("ids")).alias("line"))


def day_widths(ids: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(dt, size): 1 + the larger of the day's largest dictionary id and largest sample id."""
    d = dictionary.groupBy("dt").agg(F.max("id").alias("_dmax"))
    s = ids.select("dt", F.array_max("ids").alias("_m")).groupBy("dt").agg(F.max("_m").alias("_smax"))
    return s.join(d, "dt", "full").select(
        "dt", (F.greatest(F.coalesce("_dmax", F.lit(-1)), F.coalesce("_smax", F.lit(-1))) + 1).cast("int").alias("size")
    )


def split_part(sample_id: Column) -> Column:
    """'train' or 'test' by the first 8 hex digits of md5('42:' + sample_id); about 80% train."""
    h = F.substring(F.md5(F.concat(F.lit(SPLIT_SALT), sample_id.cast("string"))), 1, 8)
    return F.when(h < F.lit(SPLIT_THRESHOLD), F.lit("train")).otherwise(F.lit("test"))


def split_hash(sample_id: Column) -> Column:
    """The full lowercase md5 hex of '42:' + sample_id."""
    return F.md5(F.concat(F.lit(SPLIT_SALT), sample_id.cast("string")))
