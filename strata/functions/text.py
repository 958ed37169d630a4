"""Unicode-aware text normalisation."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.isspace`` accepts (tab, line breaks, the
# information separators, no-break, ideographic and the other Unicode spaces).
# Spark's ``trim`` removes only the ASCII space, so stripping uses this set.
UNICODE_WHITESPACE: str = "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))
