"""Column-level building blocks: each returns a Spark ``Column`` expression."""

from strata.functions.money import exact_sum
from strata.functions.numbers import lenient_double
from strata.functions.text import UNICODE_WHITESPACE, strip_unicode
from strata.functions.timestamps import parse_timestamp_ntz, timestamp_is_bad
from strata.functions.tokens import NULL_TOKENS, null_if_token

__all__ = [
    "NULL_TOKENS",
    "UNICODE_WHITESPACE",
    "exact_sum",
    "lenient_double",
    "null_if_token",
    "parse_timestamp_ntz",
    "strip_unicode",
    "timestamp_is_bad",
]
