"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ctrcraft.sources.workspace import stored

# Row bound below which a lookup table (dictionary, allow-list, cut table) is
# shipped to every executor instead of shuffling the large side.
BROADCAST_MAX_ROWS = 2_000_000
# The same for tables of more than a few columns, such as encoded users: their rows take
# several hundred bytes each, and a broadcast table passes through the driver whole.
NARROW_COLUMNS = 5
BROADCAST_MAX_WIDE_ROWS = 50_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound_by: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` stored and read back.

    A table with more than ``NARROW_COLUMNS`` columns may have ``BROADCAST_MAX_WIDE_ROWS`` at most.

    The count is an action on the lookup side only. ``bound_by`` is a cheaper input
    with at least as many rows as ``df`` (for example the stored rows ``df`` aggregates);
    counting it instead proves the same bound, and Parquet answers such a count from
    file footers. Beyond the bound the join stays a shuffle join. ``df`` is then read
    from a stored table, as adaptive execution splits hot keys only where the shuffle
    comes straight before the join.
    """
    if len(df.columns) > NARROW_COLUMNS:
        max_rows = min(max_rows, BROADCAST_MAX_WIDE_ROWS)
    probe = bound_by if bound_by is not None else df
    n = probe.limit(max_rows + 1).count()
    return broadcast(df) if n <= max_rows else stored(df)
