"""Parsing headerless comma-separated edge lines with Spark expressions.

A line is well-formed when it has at least two comma-separated fields and
each of the first two, after removing leading and trailing characters with
code 32 or less, is an optional ``+`` or ``-`` followed by one or more ASCII
digits whose value fits a signed 64-bit integer.  Later fields never matter,
however long: the line is split at its first two commas only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field: padding of characters 0-32, an optionally signed run of ASCII
# digits, padding again, and nothing else (\z is the very end of the text).
_INTEGER_FIELD = r"^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"


def fields(line: Column | str) -> Column:
    """The line split at its first two commas: at most three pieces."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, ",", 3)


def to_id(text: Column) -> Column:
    """The 64-bit value of a field, null unless it is a padded plain integer.

    The cast trims the padding itself; ``try_cast`` turns values beyond 64
    bits into null.
    """
    return F.when(text.rlike(_INTEGER_FIELD), text.try_cast("bigint"))


def parse_edge(line: Column | str) -> Column:
    """A struct ``(src, dst, ok)``; ``src`` and ``dst`` are null unless ``ok``."""
    parts = fields(line)
    first = to_id(F.get(parts, 0))
    second = to_id(F.get(parts, 1))
    ok = F.coalesce(first.isNotNull() & second.isNotNull(), F.lit(False))
    return F.struct(
        F.when(ok, first).alias("src"),
        F.when(ok, second).alias("dst"),
        ok.alias("ok"),
    )
