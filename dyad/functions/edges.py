"""Expressions for undirected edges given as (src, dst) rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checked(col: str, what: str = "edge endpoint") -> Column:
    """``col`` unchanged, failing the job on a null.

    ``least`` and ``greatest`` skip nulls, so without this check (1, NULL)
    would silently become the self-loop (1, 1).
    """
    return F.when(F.col(col).isNull(), F.raise_error(F.lit(f"null {what} in column {col}"))).otherwise(
        F.col(col)
    )


def low(a: str | Column = "src", b: str | Column = "dst") -> Column:
    """The smaller endpoint, in signed 64-bit order."""
    return F.least(a, b)


def high(a: str | Column = "src", b: str | Column = "dst") -> Column:
    """The larger endpoint, in signed 64-bit order."""
    return F.greatest(a, b)
