"""Customers over time: where they lived when, and how long they keep buying."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import exact_sum, parts_again, parts_total, summed_parts
from strata.operators.marts import completed


def customer_periods(dim_customers: DataFrame) -> DataFrame:
    """One row per customer and period in which name and city stayed the same.

    Takes the customer dimension of all batches (one row per batch and
    customer).  ``valid_to`` is the day on which the next period begins, null
    for the last.  Batches without the customer change nothing.  The windows
    hold one row per batch for each customer.
    """
    by_batch = Window.partitionBy("customer_id").orderBy("batch_date")
    identity = F.struct("customer_name", "city")
    starts = (
        dim_customers.where(F.col("customer_id").isNotNull())
        .withColumn("_changed", ~identity.eqNullSafe(F.lag(identity).over(by_batch)))
        .where("_changed")
    )
    return starts.select(
        "customer_id",
        "customer_name",
        "city",
        F.col("batch_date").alias("valid_from"),
        F.lead("batch_date").over(by_batch).alias("valid_to"),
    )


def sales_by_home_city(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Completed sales per month and the city where the customer lived on the order day.

    Orders from before a customer's first period count for that one.  Orders
    of customers without a period are left out.
    """
    earlier = F.lag("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    homes = periods.select(
        F.col("customer_id").alias("_customer"),
        F.col("city").alias("home_city"),
        F.when(earlier.isNotNull(), F.col("valid_from")).alias("_from"),
        F.col("valid_to").alias("_to"),
    )
    day = F.col("order_date")
    lived_there = (
        (F.col("customer_id") == F.col("_customer"))
        & (F.col("_from").isNull() | (day >= F.col("_from")))
        & (F.col("_to").isNull() | (day < F.col("_to")))
    )
    return (
        completed(fact)
        .where(day.isNotNull())
        .select("customer_id", "order_id", "order_date", "line_total")
        .join(homes, lived_there)
        .groupBy(F.substring("order_date", 1, 7).alias("order_month"), F.col("home_city").alias("city"))
        .agg(
            exact_sum("line_total").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Buyers and revenue per month of the first completed order and months since then.

    Lines are summed per customer and month first, so the window that finds
    the first month holds one row per month for each customer.
    """
    month = F.trunc(F.to_date("order_date"), "month")
    monthly = (
        completed(fact)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", month.alias("_month"))
        .agg(summed_parts("line_total").alias("_revenue"))
    )
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    cohorts = (
        monthly.withColumn("_first", first)
        .groupBy("_first", F.months_between("_month", "_first").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), parts_total(parts_again("_revenue")).alias("revenue"))
    )
    # All of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("_first"))
    return cohorts.select(
        F.date_format("_first", "yyyy-MM").alias("cohort_month"),
        "months_since",
        size.alias("cohort_size"),
        "active_customers",
        "revenue",
    )


def product_affinity(fact: DataFrame) -> DataFrame:
    """How many customers bought both products of each pair, against what chance would give.

    Pairs come from the distinct products of a customer, so even an account
    shared by many buyers adds each pair of the catalogue once at most.
    """
    bought = completed(fact).dropna(subset=["customer_id", "product_id"]).select("customer_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    first = bought.select("customer_id", F.col("product_id").alias("product_a"))
    second = bought.select("customer_id", F.col("product_id").alias("product_b"))
    pairs = (
        first.join(second, "customer_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("customers_both"))
    )
    all_customers = bought.select(F.count_distinct("customer_id")).scalar()
    expected = F.col("customers_a").cast("double") * F.col("customers_b")
    return (
        pairs.join(buyers.select(F.col("product_id").alias("product_a"), F.col("n").alias("customers_a")), "product_a")
        .join(buyers.select(F.col("product_id").alias("product_b"), F.col("n").alias("customers_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "customers_both",
            "customers_a",
            "customers_b",
            (F.col("customers_both") * all_customers / expected).alias("lift"),
        )
    )


def rolling_active_customers(fact: DataFrame, windows: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Exact distinct buyers per category over the last days up to each day with sales.

    A customer who buys on a day counts in every window that ends from then on
    until the window has passed, or until the next day they buy, from which
    they are counted anew.  So each day they buy adds one at its start and takes
    it back at its end, and running sums over the days give the counts.  Rows
    are not repeated for the days of a window.
    """
    bought = (
        completed(fact)
        .dropna(subset=["order_date", "category"])
        .select("category", "customer_id", F.to_date("order_date").alias("day"))
        .distinct()
        .withColumn("next_day", F.lead("day").over(Window.partitionBy("category", "customer_id").orderBy("day")))
    )
    one = F.col("customer_id").isNotNull().cast("long")
    none = F.lit(0).cast("long")

    def step(day: Column, changes: dict[int, Column], sales: bool) -> Column:
        return F.struct(day.alias("day"), F.lit(sales).alias("sales"), *[changes.get(w, none).alias(f"customers_{w}d") for w in windows])

    steps = [step(F.col("day"), dict.fromkeys(windows, one), True)]
    steps += [step(F.least(F.date_add("day", w), "next_day"), {w: -one}, False) for w in windows]
    counts = [f"customers_{w}d" for w in windows]
    daily = (
        bought.select("category", F.inline(F.array(*steps)))
        .groupBy("category", "day")
        .agg(F.max("sales").alias("sales"), *[F.sum(c).alias(c) for c in counts])
    )
    so_far = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily.select("category", "day", "sales", *[F.sum(c).over(so_far).alias(c) for c in counts])
        .where("sales")
        .select(F.col("day").cast("string").alias("order_date"), "category", *counts)
    )
