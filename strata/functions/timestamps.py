"""Strict parsing of timestamp text into zone-less timestamps."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time without a zone.
DEFAULT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Any of the ISO 8601 forms of a date and a time to the second: a space or T
# between them, then perhaps a fraction and an offset.
ISO_8601 = "ISO 8601"
_ISO_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]{1,9})?(Z|[+-](0[0-9]|1[0-8])(:?[0-5][0-9])?)?\z"
)

# Fields of a format: the text each accepts, and its value where a format lacks it.
_FIELDS = {
    "yyyy": ("[0-9]{4}", 1970),
    "MM": ("[0-9]{2}", 1),
    "dd": ("[0-9]{2}", 1),
    "HH": ("[0-9]{2}", 0),
    "mm": ("[0-5][0-9]", 0),
    "ss": ("[0-5][0-9]", 0),
}


def timestamp_pattern(fmt: str = DEFAULT_FORMAT) -> str:
    """Regular expression for the text of a format: ISO_8601, or one with yyyy, MM, dd, HH, mm and ss at most once each."""
    if fmt == ISO_8601:
        return _ISO_PATTERN
    return "^" + re.sub("|".join(_FIELDS), lambda field: _FIELDS[field[0]][0], re.escape(fmt)) + r"\z"


def _part(c: Column, fmt: str, field: str) -> Column:
    if field not in fmt:
        return F.lit(_FIELDS[field][1])
    return F.substring(c, fmt.index(field) + 1, len(field)).cast("int")


def try_parse_timestamp_ntz(col: Column | str, fmt: str = DEFAULT_FORMAT) -> Column:
    """Parse text of one format; unparseable text or impossible dates give null.

    Of ISO 8601 text the local time as written is taken, to the microsecond;
    an offset does not shift it.

    Built from the fields with ``try_make_timestamp_ntz`` so the result does not
    depend on the session time zone or on ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    layout = DEFAULT_FORMAT if fmt == ISO_8601 else fmt
    parts = [_part(c, layout, field) for field in _FIELDS]
    if fmt == ISO_8601:
        parts[-1] = F.regexp_extract(F.substring(c, layout.index("ss") + 1, len("ss.ffffff")), "^[0-9.]+", 0).try_cast("decimal(16,6)")
    return F.when(c.rlike(timestamp_pattern(fmt)), F.try_make_timestamp_ntz(*parts))


def timestamp_is_bad(col: Column | str, fmt: str = DEFAULT_FORMAT) -> Column:
    """True where the text is present but is not a valid timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & try_parse_timestamp_ntz(c, fmt).isNull()


def parse_timestamp_ntz(
    col: Column | str, strict: bool = True, what: str = "order_ts", fmt: str = DEFAULT_FORMAT
) -> Column:
    """Parse a timestamp column; in strict mode unparseable text raises when evaluated."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = try_parse_timestamp_ntz(c, fmt)
    if not strict:
        return parsed
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), c)).cast("timestamp_ntz"),
    ).otherwise(parsed)
