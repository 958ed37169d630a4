"""Missing-value tokens of a CSV reader.

A raw drop is CSV text; a field that holds one of these exact strings is read
as a missing value, as a pandas-style CSV reader does by default for the tokens
that occur in practice.  Matching is exact: case and surrounding spaces matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts read as null, in the order they are usually documented.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_token(col: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Return ``col`` with every exact missing-value token replaced by null.

    With more than ten tokens Catalyst turns the ``IN`` list into a hash-set
    lookup (``InSet``), so this stays one cheap codegen'd expression per field.
    A column name is expanded in one SQL expression, which keeps plan
    construction to a single call however many tokens there are.
    """
    if isinstance(col, str):
        name = "`" + col.replace("`", "``") + "`"
        listed = ", ".join(_sql_literal(t) for t in tokens)
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN CAST(NULL AS STRING) ELSE {name} END")
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)
