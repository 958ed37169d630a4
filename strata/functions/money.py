"""Sums of floating-point money amounts that do not depend on the order of rows.

A double sum changes with partitioning.  Amounts are therefore summed as
decimals, in two parts by size so that large ones neither overflow nor cost the
small ones their digits.  Amounts beyond any decimal, infinite ones included,
are summed as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# From here on a double has no fraction, and from there on it exceeds what a
# decimal can sum over many rows.
WHOLE_FROM = 1e16
HUGE_FROM = 1e28


def summed_parts(col: Column | str) -> Column:
    """Aggregate an amount into a struct of partial sums, which can be summed again."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    size = F.abs(c)
    small = F.when(size < WHOLE_FROM, c).cast("decimal(38,10)")
    large = F.when((size >= WHOLE_FROM) & (size < HUGE_FROM), c).cast("decimal(38,0)")
    return F.struct(F.sum(small).alias("small"), F.sum(large).alias("large"), F.sum(F.when(size >= HUGE_FROM, c)).alias("huge"))


def parts_again(parts: str) -> Column:
    """Aggregate a column of partial sums into one struct of the same kind."""
    return F.struct(*(F.sum(f"{parts}.{part}").alias(part) for part in ("small", "large", "huge")))


def parts_total(parts: Column, round_to: int | None = 4) -> Column:
    """The amount that partial sums add up to, as a double; 0 when there was none."""
    small = parts["small"] if round_to is None else F.round(parts["small"], round_to)
    zero = F.lit(0.0)
    return F.coalesce(small.cast("double"), zero) + F.coalesce(parts["large"].cast("double"), zero) + F.coalesce(parts["huge"], zero)


def exact_sum(col: Column | str, round_to: int | None = 4) -> Column:
    """Sum an amount exactly, round, and return a double; an empty or all-null sum is 0."""
    return parts_total(summed_parts(col), round_to)
