"""Column expressions for the packed text formats of the daily tables.

Every helper returns a ``Column`` built from built-in Spark SQL functions, so
the work stays inside the JVM and can be fused into whole-stage code
generation. Nothing here collects data or calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. NaN and Infinity do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A base-10 integer with an optional leading minus.
INTEGER_PATTERN = r"^-?[0-9]+$"
# A non-negative base-10 integer.
NATURAL_PATTERN = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(text) -> Column:
    """The text read as a double when it is a finite decimal number, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def natural_or_null(text) -> Column:
    """The text read as a bigint when it is a non-negative base-10 integer, else NULL."""
    t = _col(text)
    return F.when(t.rlike(NATURAL_PATTERN), t.try_cast("bigint"))


def integer_or_null(text) -> Column:
    """The text read as a bigint when it is a base-10 integer, else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def stripped(text) -> Column:
    """The text without white space of any kind around it."""
    return F.btrim(_col(text), F.lit(" \t\n\r\f\v"))


def entries(cell) -> Column:
    """Non-empty comma-separated entries of a cell; NULL stays NULL."""
    return F.filter(F.split(_col(cell), ","), lambda e: e != "")


def numbered_entries(cell) -> Column:
    """``array<struct<position int, entry string>>`` of the non-empty entries, positions from 1."""
    return F.transform(
        entries(cell),
        lambda e, i: F.struct((i + 1).alias("position"), e.alias("entry")),
    )


def split_pair(entry: Column) -> tuple[Column, Column]:
    """(name, value text) of ``name:value`` split at the first ':'; value text is NULL without ':'."""
    parts = F.split(entry, ":", 2)
    return F.get(parts, 0), F.get(parts, 1)


def weighted_entries(cell) -> Column:
    """Parse a packed ``name:value,...`` cell.

    Returns ``array<struct<position, entry, name, vtext, value>>`` with one element per
    non-empty entry, in cell order. ``name`` is the text before the first ':' (the whole
    entry without one), ``vtext`` the text after it (NULL without ':') and ``value`` that
    text as a double when it is a decimal number.
    """
    def parse(e, i):
        name, vtext = split_pair(e)
        return F.struct(
            (i + 1).alias("position"),
            e.alias("entry"),
            name.alias("name"),
            vtext.alias("vtext"),
            F.when(vtext.rlike(DECIMAL_PATTERN), vtext.try_cast("double")).alias("value"),
        )

    return F.transform(entries(cell), parse)


def json_string(c) -> Column:
    """A string as an escaped JSON string literal (with quotes)."""
    return F.to_json(_col(c).cast("string").cast("variant"))


def fixed4(c) -> Column:
    """A number as text with exactly four decimals, rounded half-up."""
    return F.format_string("%.4f", F.round(_col(c), 4))


def round4(c) -> Column:
    """Round half-up to four decimals."""
    return F.round(_col(c), 4)
