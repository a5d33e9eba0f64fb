"""Handing a set of test items to all tasks, a bounded part at a time."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of item texts that every task holds at once, on average.
BLOCK_BYTES = 8_000_000


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Distinct (item_id, text) rows of ``items`` in blocks of about ``block_bytes`` each.

    Rows are dealt by a hash, so a test set of any size passes through the driver a block at
    a time. Items without text are left out.
    """
    rows = items.select("item_id", "text").where("text is not null").distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil(total / block_bytes)
    for i in range(n):
        yield rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).orderBy("item_id", "text").toArrow()
