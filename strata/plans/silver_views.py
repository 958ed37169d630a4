"""The Silver layer as lazy views over raw drop tables.

These plans compute, without writing anything, what the Silver build would
write for every batch at once.  Batches whose build would fail (an
unparseable timestamp on a line that passed the filters) are left out.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.operators import conform, profiles
from strata.rules import DEFAULT_RULES, SilverRules
from strata.sources import drops


class SilverViews:
    """Lazily built Silver views; each table's plan is built on first use."""

    def __init__(self, spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES):
        self._spark, self._dir, self._rules = spark, drops_dir, rules

    @cached_property
    def batches(self) -> DataFrame:
        """Batches that have fact rows, one row per batch day."""
        lines = conform.buildable_orders(drops.read_orders(self._spark, self._dir), self._rules.orders)
        return lines.select("batch_date").distinct()

    @cached_property
    def successful_batches(self) -> DataFrame:
        """Batches whose build succeeds, those that cleaning leaves empty included; one row per batch day."""
        o = self._rules.orders
        lines = drops.read_orders(self._spark, self._dir)
        outcome = profiles.batch_outcome(lines, o.drop_null_columns, o.min_quantity, ts_format=o.timestamp_format)
        return outcome.where("NOT failed").select("batch_date")

    @cached_property
    def orders(self) -> DataFrame:
        return conform.clean_orders(drops.read_orders(self._spark, self._dir), self._rules.orders)

    @cached_property
    def customers(self) -> DataFrame:
        return conform.clean_customers(drops.read_customers(self._spark, self._dir), self._rules.customers)

    @cached_property
    def products(self) -> DataFrame:
        return conform.clean_products(drops.read_products(self._spark, self._dir), self._rules.products)

    @cached_property
    def fact(self) -> DataFrame:
        return conform.conform_fact(self.orders, self.customers, self.products)

    def fact_with(self, customers: bool = True, products: bool = True) -> DataFrame:
        """The fact with only the lookups a plan uses; unused attributes are null."""
        return conform.conform_fact(
            self.orders,
            self.customers if customers else None,
            self.products if products else None,
        )

    @cached_property
    def fact_with_match_flags(self) -> DataFrame:
        return conform.conform_fact(
            self.orders,
            self.customers,
            self.products,
            match_flags=True,
        )


def silver_views(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> SilverViews:
    """Clean orders, customers and products of every batch under ``rules``."""
    return SilverViews(spark, drops_dir, rules)


def fact_orders_view(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """The Silver fact for every batch whose build succeeds."""
    return silver_views(spark, drops_dir, rules).fact
