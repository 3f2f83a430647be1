"""Helpers for referencing and building columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots, spaces or brackets."""
    return F.col("`" + name.replace("`", "``") + "`")


def project_without_pushdown(*exprs: Column) -> Column:
    """Project named expressions while blocking predicate pushdown.

    Catalyst pushes a filter through a plain projection by inlining the projected expression,
    which would split or parse a line again for every field that the filter references. It does not do
    so through a generator.
    """
    return F.inline(F.array(F.struct(*exprs)))


def isin_integers(name: str, values: Iterable[int]) -> Column:
    """Build an `isin` predicate for an integer column in a single call, regardless of the number of values."""
    literals = ", ".join(f"{int(value)}L" for value in values)
    return F.expr(f"`{name}` IN ({literals})") if literals else F.lit(False)


def long_array(values: Iterable[int]) -> Column:
    """Build an `array<bigint>` literal in a single call, regardless of the number of values."""
    return F.expr(
        f"CAST(array({', '.join(f'{int(value)}L' for value in values)}) AS array<bigint>)"
    )
