"""Reference SQL (DuckDB dialect) stating what several plans return.

The SQL files beside this module express the same results as the Spark plans
in plain SQL over the raw drop tables registered as views
(``order_drops``, ``customer_drops``, ``product_drops``).  Tests run both and
compare them row by row.
"""

from __future__ import annotations

from pathlib import Path

from strata.functions.text import UNICODE_WHITESPACE
from strata.functions.tokens import NULL_TOKENS

SQL_DIR = Path(__file__).with_name("sql")


def _token_list() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _whitespace_expr() -> str:
    return " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)


def silver_ctes() -> str:
    """The Silver layer as a chain of common table expressions."""
    text = (SQL_DIR / "silver_layer.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return body.format(null_tokens=_token_list(), whitespace=_whitespace_expr())


def reference_sql(name: str) -> str:
    """A complete statement for ``name``: the Silver CTEs followed by the query's own SELECT."""
    query = (SQL_DIR / f"{name}.sql").read_text().format(null_tokens=_token_list(), whitespace=_whitespace_expr())
    return "WITH " + silver_ctes() + "\n" + query


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "silver_layer")
