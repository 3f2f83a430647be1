"""Numeric expressions shared by dataset splits, metrics and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Check that a value is neither NaN nor infinite; null stays null. Spark orders NaN above infinity."""
    return F.abs(number.cast("double")) < float("inf")


def finite_or_null(number: Column) -> Column:
    return F.when(is_finite(number), number)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def zero_if_null(name: str) -> Column:
    """Replace nulls with 0 and keep the column name, e.g. for counts after an outer join."""
    return F.coalesce(name, F.lit(0)).alias(name)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform integer division without converting to double."""
    return F.call_function("div", numerator, F.lit(denominator))


def format_ratio(numerator: Column, denominator: Column, decimals: int = 4) -> Column:
    """Format a ratio of two counts, rounded half up, or return null if the denominator is 0.

    Rounding uses integer arithmetic, because floating-point error can round a tie such as 3/20000
    in the wrong direction.
    """
    scale = 10**decimals
    scaled = integer_divide(
        2 * scale * numerator.cast("bigint") + denominator, 2 * denominator
    )
    return F.when(
        denominator > 0,
        F.format_string(
            f"%d.%0{decimals}d", integer_divide(scaled, scale), scaled % scale
        ),
    )


def seeded_hash(key: Column, seed: int) -> Column:
    """Return a deterministic 32-bit hash of the key and seed: the first 8 hex digits of MD5("seed:key")."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(digest.substr(1, 8), 16, 10).cast("bigint")
