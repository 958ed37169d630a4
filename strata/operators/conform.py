"""Silver tables: clean customers, products and orders, and the conformed fact."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import lenient_double
from strata.operators.cleaning import (
    BATCH,
    FILE_ORDER,
    PIECE,
    bad_timestamp_batches,
    bucket_status,
    coerce_min_quantity,
    drop_missing,
    ensure_columns,
    in_pieces,
    keep_first,
    normalize_customer_text,
    order_day_and_total,
    strip_columns,
    typed_order_columns,
)
from strata.rules import CustomerRules, OrderRules, ProductRules

ORDER_COLUMNS: tuple[str, ...] = (
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_ts",
    "status",
    "channel",
)
CLEAN_ORDER_COLUMNS: tuple[str, ...] = (
    "batch_date",
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_ts",
    "status",
    "channel",
    "order_date",
    "line_total",
)
DIM_CUSTOMER_COLUMNS: tuple[str, ...] = ("batch_date", "customer_id", "customer_name", "email", "city", "signup_date")
DIM_PRODUCT_COLUMNS: tuple[str, ...] = ("batch_date", "product_id", "product_name", "category", "unit_price")
CUSTOMER_ATTRIBUTES: tuple[str, ...] = ("customer_name", "city")
PRODUCT_ATTRIBUTES: tuple[str, ...] = ("product_name", "category")
FACT_COLUMNS: tuple[str, ...] = CLEAN_ORDER_COLUMNS + CUSTOMER_ATTRIBUTES + PRODUCT_ATTRIBUTES

FACT_SCHEMA = (
    "batch_date string, order_id string, customer_id string, product_id string, quantity double, "
    "unit_price double, order_ts timestamp_ntz, status string, channel string, order_date string, "
    "line_total double, customer_name string, city string, product_name string, category string"
)
DIM_CUSTOMER_SCHEMA = (
    "batch_date string, customer_id string, customer_name string, email string, city string, signup_date string"
)
DIM_PRODUCT_SCHEMA = "batch_date string, product_id string, product_name string, category string, unit_price double"


def known_first(df: DataFrame, known: Sequence[str]) -> DataFrame:
    """``df`` with its known columns first, then those that upstream added; the file position goes."""
    return df.select(*known, *[c for c in df.columns if c not in (*known, *FILE_ORDER)])


def clean_customers(customers: DataFrame, rules: CustomerRules = CustomerRules(), pieces: Callable[[str], Column] | None = None) -> DataFrame:
    """Customer dimension: normalized email and city, first record per batch and key."""
    df = ensure_columns(customers, ("customer_name", "email", "city", "signup_date"))
    df = normalize_customer_text(df, rules.missing_city)
    return keep_first(df, rules.dedupe_on, pieces=pieces).drop(PIECE)


def clean_products(products: DataFrame, rules: ProductRules = ProductRules()) -> DataFrame:
    """Product dimension: stripped names, typed price, first record per batch and key."""
    df = ensure_columns(products, ("product_name", "category", "unit_price"))
    df = strip_columns(df, ["product_name"]).withColumn("unit_price", lenient_double("unit_price"))
    return keep_first(df, rules.dedupe_on)


def filter_orders(orders: DataFrame, rules: OrderRules = OrderRules()) -> DataFrame:
    """The row filters of order cleaning: required columns, then the quantity bound."""
    df = ensure_columns(orders, ORDER_COLUMNS)
    df = drop_missing(df, rules.drop_null_columns)
    return coerce_min_quantity(df, rules.min_quantity)


def buildable_orders(orders: DataFrame, rules: OrderRules = OrderRules()) -> DataFrame:
    """Lines that pass the filters, without batches that hold an unparseable timestamp among them."""
    filtered = filter_orders(orders, rules)
    # One row per failing batch day; bounded by the number of batches.
    failed = bad_timestamp_batches(filtered, ts_format=rules.timestamp_format)
    return filtered.join(F.broadcast(failed), BATCH, "left_anti")


def clean_orders(
    orders: DataFrame, rules: OrderRules = OrderRules(), strict: bool = False, pieces: Callable[[str], Column] | None = None
) -> DataFrame:
    """Clean order lines per batch, keeping position columns for later file-order use.

    Steps run in the order that decides the result: required keys, quantity,
    status buckets, timestamp and derived columns, then keep-first per
    batch and order id (so the first *valid* line wins).

    With ``strict=False`` batches holding an unparseable timestamp on a line
    that passed the filters are left out whole, as their Silver build would
    fail; with ``strict=True`` such a line raises when the plan runs.

    With ``pieces`` (see :func:`in_pieces`) the lines are laid out by batch for
    the lookups of :func:`conform_fact`, which then do not move them again.
    """
    filtered = filter_orders(orders, rules) if strict else buildable_orders(orders, rules)
    df = bucket_status(filtered, rules.valid_status_values, other=rules.unknown_status)
    df = typed_order_columns(df, strict=strict, ts_format=rules.timestamp_format)
    # The day and the total follow from other columns, so they are not moved with the lines.
    return order_day_and_total(keep_first(df, rules.dedupe_on, pieces=pieces))


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    attributes: Sequence[str],
    batch_col: str = BATCH,
    matched_flag: str | None = None,
    pieces: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Left-join ``attributes`` of ``dim`` onto ``fact`` by batch and null-safe key.

    Only the key and the listed attributes of the dimension are joined, so its
    other columns never reach the fact.  Rows without a match keep null
    attributes.  Spark chooses the join from the dimension's size in bytes.

    With ``pieces`` (see :func:`in_pieces`) the rows are moved once for both the
    join and a table stored by batch.  Rows that are laid out in pieces already
    stay where they are: every piece of a batch gets the batch's dimension rows.
    """
    extra = [F.lit(True).alias("_d_hit")] if matched_flag else []
    d = dim.select(F.col(batch_col).alias("_d_batch"), F.col(key).alias("_d_key"), *attributes, *extra)
    laid_out = PIECE in fact.columns
    if pieces is not None and laid_out:
        every_piece = F.explode(F.sequence(F.lit(0).cast("long"), pieces("_d_batch").cast("long") - 1))
        d = d.withColumn("_d_piece", every_piece).repartition("_d_batch", "_d_piece")
    elif pieces is not None:
        fact, d = in_pieces(fact, batch_col, [key], pieces), in_pieces(d, "_d_batch", ["_d_key"], pieces, "_d_piece")
    cond = (fact[batch_col] == d["_d_batch"]) & fact[key].eqNullSafe(d["_d_key"])
    if pieces is not None:
        cond = cond & (fact[PIECE] == d["_d_piece"])
    out = fact.join(d, cond, "left").drop("_d_batch", "_d_key", "_d_piece", *([] if laid_out else [PIECE]))
    if matched_flag:
        out = out.withColumn(matched_flag, F.col("_d_hit").isNotNull()).drop("_d_hit")
    return out


def conform_fact(
    orders: DataFrame,
    customers: DataFrame | None,
    products: DataFrame | None,
    match_flags: bool = False,
    pieces: Callable[[str], Column] | None = None,
) -> DataFrame:
    """The Silver fact: clean orders enriched from the same batch's dimensions.

    Each dimension is unique per batch and key, so a lookup never changes the
    number of rows.  A dimension passed as ``None`` is not joined and its
    attributes are null: plans that do not use them skip that join (and its
    shuffle) entirely.  With ``match_flags`` two booleans,
    ``_customer_matched`` and ``_product_matched``, tell whether each lookup
    found a dimension row.  Columns that upstream added to the orders stay, at
    the end, unless a dimension attribute has their name.  With ``pieces`` (see
    :func:`lookup`) the customer lookup, which is the last one, leaves the rows
    laid out by batch; orders cleaned with the same ``pieces`` are not moved at all.
    """
    df = orders.drop(*CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES)
    if products is not None:
        df = lookup(
            df,
            products,
            "product_id",
            PRODUCT_ATTRIBUTES,
            matched_flag="_product_matched" if match_flags else None,
            pieces=pieces if PIECE in df.columns else None,
        )
    else:
        df = df.withColumns({c: F.lit(None).cast("string") for c in PRODUCT_ATTRIBUTES})
    if customers is not None:
        flag = "_customer_matched" if match_flags else None
        df = lookup(df, customers, "customer_id", CUSTOMER_ATTRIBUTES, matched_flag=flag, pieces=pieces)
    else:
        df = df.withColumns({c: F.lit(None).cast("string") for c in CUSTOMER_ATTRIBUTES})
    return known_first(df.drop(PIECE), FACT_COLUMNS)
