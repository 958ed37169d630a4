"""Accounting of order cleaning: which raw lines each rule removes.

Duplicates are found without a window over the key: identical stored records
are first collapsed into one row with a count, the first position per key is
an aggregate, and the two meet in a join that adaptive execution can split.
A key or a record repeated millions of times therefore never sits whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import lenient_double
from strata.functions.timestamps import parse_timestamp_ntz
from strata.functions.tokens import null_if_token
from strata.operators.cleaning import bucket_values
from strata.rules import OrderRules

BATCH = "batch_date"
FILE_ORDER: tuple[str, ...] = ("source_file", "line_no")
MISSING_KEY = "missing_key"
BAD_QUANTITY = "bad_quantity"
DUPLICATE = "duplicate"

# Largest number of copies produced from one array when expanding counts.
REPEAT_CHUNK = 10_000


def _key_missing(rules: OrderRules) -> Column:
    out = F.lit(False)
    for c in rules.drop_null_columns:
        out = out | null_if_token(c).isNull()
    return out


def _quantity_bad(rules: OrderRules) -> Column:
    q = lenient_double(null_if_token("quantity"))
    return F.coalesce(q < F.lit(float(rules.min_quantity)), F.lit(True))


def with_rejection_stage(raw_orders: DataFrame, rules: OrderRules = OrderRules()) -> DataFrame:
    """Add ``_stage``: 'missing_key', 'bad_quantity' or null for lines that pass the filters.

    Rules are evaluated on token-read values; stored text is left as it is.
    """
    stage = F.when(_key_missing(rules), F.lit(MISSING_KEY)).when(_quantity_bad(rules), F.lit(BAD_QUANTITY))
    return raw_orders.withColumn("_stage", stage)


def _dedupe_keys(rules: OrderRules) -> list[Column]:
    return [null_if_token(k).alias(f"_k_{k}") for k in rules.dedupe_on]


def cleaning_accounting(raw_orders: DataFrame, rules: OrderRules = OrderRules(), batch_col: str = BATCH) -> DataFrame:
    """Per batch: lines in, dropped by each rule, and kept."""
    staged = with_rejection_stage(raw_orders, rules)
    counts = staged.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("_stage") == F.lit(MISSING_KEY)).alias("dropped_keys"),
        F.count_if(F.col("_stage") == F.lit(BAD_QUANTITY)).alias("dropped_quantity"),
    )
    per_key = (
        staged.where(F.col("_stage").isNull())
        .select(batch_col, *_dedupe_keys(rules))
        .groupBy(batch_col, *[f"_k_{k}" for k in rules.dedupe_on])
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    dups = per_key.groupBy(batch_col).agg((F.sum("_n") - F.count(F.lit(1))).alias("dropped_duplicates"))
    out = counts.join(dups, batch_col, "left").fillna(0, subset=["dropped_duplicates"])
    return out.withColumn(
        "rows_kept", F.col("rows_in") - F.col("dropped_keys") - F.col("dropped_quantity") - F.col("dropped_duplicates")
    ).select(batch_col, "rows_in", "dropped_keys", "dropped_quantity", "dropped_duplicates", "rows_kept")


def repeat_rows(df: DataFrame, count_col: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times, in chunks spread over tasks.

    A row standing for many copies is first split into chunks of at most
    ``chunk`` copies; the chunks are redistributed before they are expanded,
    so one heavily repeated record is expanded by many tasks.
    """
    n = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / F.lit(chunk)).cast("long"))))
    spread = chunks.repartition("_chunk", *[c for c in df.columns if c != count_col][:2])
    in_chunk = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), in_chunk))).drop("_chunk", "_copy")


def _cleaning_order(columns: list[str], rules: OrderRules) -> Column:
    """A struct that sorts stored lines as cleaning does: by position in the file, then by cleaned values.

    Stored text comes last, for lines that cleaning makes equal.
    """
    cleaned = {
        "quantity": lenient_double(null_if_token("quantity")),
        "unit_price": lenient_double(null_if_token("unit_price")),
        "order_ts": parse_timestamp_ntz(null_if_token("order_ts"), strict=False, fmt=rules.timestamp_format),
        "status": bucket_values(null_if_token("status"), rules.valid_status_values, rules.unknown_status),
    }
    ties = [c for c in columns if c not in FILE_ORDER]
    values = [cleaned[c] if c in cleaned else null_if_token(c) for c in ties]
    parts = [*(F.col(c) for c in FILE_ORDER), *values, *(F.col(c) for c in ties)]
    return F.struct(*(part.alias(f"p{i}") for i, part in enumerate(parts)))


def rejected_rows(raw_orders: DataFrame, rules: OrderRules = OrderRules(), batch_col: str = BATCH) -> DataFrame:
    """Every stored order line that cleaning removes, text unchanged, with the first rule removing it."""
    columns = list(raw_orders.columns)
    staged = with_rejection_stage(raw_orders, rules)
    filtered = staged.where(F.col("_stage").isNotNull()).select(*columns, F.col("_stage").alias("reason"))

    passing = staged.where(F.col("_stage").isNull()).drop("_stage")
    records = passing.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    key_cols = [f"_k_{k}" for k in rules.dedupe_on]
    position = _cleaning_order([c for c in columns if c != batch_col], rules)
    keyed = records.select("*", *_dedupe_keys(rules), position.alias("_pos"))
    first = keyed.groupBy(batch_col, *key_cols).agg(F.min("_pos").alias("_first_pos"))
    f = first.select(F.col(batch_col).alias("_fb"), *[F.col(k).alias(f"{k}_f") for k in key_cols], "_first_pos")
    on = [F.col(batch_col) == F.col("_fb")] + [F.col(k).eqNullSafe(F.col(f"{k}_f")) for k in key_cols]
    cond_all = on[0]
    for c in on[1:]:
        cond_all = cond_all & c
    marked = keyed.join(f, cond_all, "inner").withColumn(
        "_dups", F.col("_n") - F.when(F.col("_pos").eqNullSafe(F.col("_first_pos")), F.lit(1)).otherwise(F.lit(0))
    )
    dups = repeat_rows(marked.where(F.col("_dups") > 0).select(*columns, "_dups"), "_dups").withColumn(
        "reason", F.lit(DUPLICATE)
    )
    return filtered.unionByName(dups.select(*columns, "reason"))
