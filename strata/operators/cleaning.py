"""Row-level cleaning operators for the Silver layer.

Every operator takes and returns a DataFrame and leaves columns it does not
touch unchanged, so unknown upstream columns pass through.  Deduplication is
always scoped to a batch: a key seen on two drop days is two rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbers import lenient_double
from strata.functions.text import strip_unicode
from strata.functions.timestamps import DEFAULT_FORMAT, parse_timestamp_ntz, timestamp_is_bad

BATCH = "batch_date"
FILE_ORDER: tuple[str, ...] = ("source_file", "line_no")
PIECE = "_piece"


def ensure_columns(df: DataFrame, columns: Sequence[str], dtype: str = "string") -> DataFrame:
    """Add each missing column as nulls, e.g. a column an older drop did not have yet."""
    missing = [c for c in columns if c not in df.columns]
    if not missing:
        return df
    return df.withColumns({c: F.lit(None).cast(dtype) for c in missing})


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null (floating NaN counts as null)."""
    return df.dropna(how="any", subset=list(columns))


def coerce_min_quantity(df: DataFrame, minimum: float = 1.0, column: str = "quantity") -> DataFrame:
    """Parse ``column`` leniently as a double and keep rows with a value >= ``minimum``.

    Unparseable, NaN, infinite and null quantities fail the bound and are dropped.
    """
    return df.withColumn(column, lenient_double(column)).where(F.col(column) >= F.lit(float(minimum)))


def bucket_values(col: Column | str, allowed: Sequence[str], other: str = "UNKNOWN") -> Column:
    """Keep a value only if it is exactly one of ``allowed``; otherwise ``other``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*allowed), c).otherwise(F.lit(other))


def bucket_status(
    df: DataFrame, allowed: Sequence[str] = ("COMPLETED", "CANCELLED"), column: str = "status", other: str = "UNKNOWN"
) -> DataFrame:
    """Replace null or unlisted statuses by ``other``; case and spaces matter."""
    return df.withColumn(column, bucket_values(column, allowed, other))


def normalized_email(col: Column | str = "email") -> Column:
    """Lower-case, then strip Unicode whitespace; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_unicode(F.lower(c))


def normalized_city(col: Column | str = "city", missing: str = "UNKNOWN") -> Column:
    """Default a missing city, then strip it (so a blank city becomes '')."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_unicode(F.coalesce(c, F.lit(missing)))


def normalize_customer_text(df: DataFrame, missing_city: str = "UNKNOWN") -> DataFrame:
    """Normalize ``email`` and ``city`` of a customer drop in place."""
    return df.withColumns({"email": normalized_email("email"), "city": normalized_city("city", missing_city)})


def strip_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip surrounding Unicode whitespace from each listed text column."""
    return df.withColumns({c: strip_unicode(c) for c in columns})


def derive_order_columns(df: DataFrame, strict: bool = True, ts_format: str = DEFAULT_FORMAT) -> DataFrame:
    """Parse ``order_ts``, derive ``order_date``, type ``unit_price`` and compute ``line_total``.

    ``line_total`` is the line's own quantity times its own charged price,
    unrounded; a null on either side gives null.  In strict mode an
    unparseable non-null timestamp raises when the column is evaluated.
    """
    return order_day_and_total(typed_order_columns(df, strict, ts_format))


def typed_order_columns(df: DataFrame, strict: bool = True, ts_format: str = DEFAULT_FORMAT) -> DataFrame:
    """``order_ts`` as a timestamp and ``unit_price`` as a number."""
    ts = parse_timestamp_ntz("order_ts", strict=strict, fmt=ts_format)
    return df.withColumns({"order_ts": ts, "unit_price": lenient_double("unit_price")})


def order_day_and_total(df: DataFrame) -> DataFrame:
    """``order_date`` and ``line_total`` of lines with typed columns."""
    total = F.col("quantity") * F.col("unit_price")
    return df.withColumns({"order_date": F.to_date("order_ts").cast("string"), "line_total": total})


def in_pieces(df: DataFrame, batch_col: str, keys: Sequence[str], pieces: Callable[[str], Column], name: str = PIECE) -> DataFrame:
    """Rows laid out by batch, large batches in several pieces, with the number of their piece.

    ``pieces`` gives, for a batch column, how many pieces a batch is cut into.
    Rows with the same keys are in one piece, and each piece is in one task.
    """
    return df.withColumn(name, F.pmod(F.xxhash64(*keys), pieces(batch_col))).repartition(batch_col, name)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = FILE_ORDER,
    batch_col: str | None = BATCH,
    pieces: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Keep, per batch and key, the row that comes first in ``order_by``.

    Null keys form one group.  Remaining columns break ties so the choice is
    deterministic even between records re-delivered with the same position.
    The rows are moved before they are sorted, so no task that reads the input
    sorts a whole input split in memory.

    With ``pieces`` (see :func:`in_pieces`) the rows are laid out by batch on
    the way, ready to be stored by batch without a second shuffle.  They keep
    the number of their piece.
    """
    part = ([batch_col] if batch_col else []) + list(keys)
    ties = [c for c in df.columns if c not in part and c not in order_by]
    if pieces is not None:
        df = in_pieces(df, batch_col, keys, pieces)
        part.append(PIECE)
    else:
        df = df.repartition(*part)
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in [*order_by, *ties]])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def bad_timestamp_batches(
    filtered: DataFrame, column: str = "order_ts", batch_col: str = BATCH, ts_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Batches holding a non-null, unparseable timestamp among the given (already filtered) lines.

    One row per failing batch day: the result is bounded by the number of
    batches, not by the number of lines.
    """
    return filtered.where(timestamp_is_bad(column, ts_format)).select(batch_col).distinct()
