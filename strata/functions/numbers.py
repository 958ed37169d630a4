"""Lenient numeric parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, optionally surrounded by ASCII whitespace.
# Suffixed forms such as '1d' or '2f', which a JVM cast would accept, and the
# words NaN / Infinity are rejected.
DECIMAL_TEXT = r"^[ \t\n\r\f\x0B]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\x0B]*$"


def lenient_double(col: Column | str) -> Column:
    """Parse text as a double; anything that is not a finite decimal number is null."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.when(c.rlike(DECIMAL_TEXT), F.trim(c, F.lit(" \t\n\r\f\x0b")).try_cast("double"))
    return F.when(F.isnan(parsed) | (F.abs(parsed) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(
        parsed
    )
