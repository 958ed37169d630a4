"""Cleaning rules for the Silver layer.

Rules are plain frozen dataclasses so that they can be built in code, from a
mapping loaded from any configuration file, or varied for a replay.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from strata.functions.timestamps import DEFAULT_FORMAT


@dataclass(frozen=True)
class OrderRules:
    """How raw order lines become clean order lines."""

    drop_null_columns: tuple[str, ...] = ("order_id", "customer_id")
    valid_status_values: tuple[str, ...] = ("COMPLETED", "CANCELLED")
    min_quantity: float = 1.0
    dedupe_on: tuple[str, ...] = ("order_id",)
    unknown_status: str = "UNKNOWN"
    timestamp_format: str = DEFAULT_FORMAT


@dataclass(frozen=True)
class CustomerRules:
    """How a customer drop becomes the customer dimension."""

    dedupe_on: tuple[str, ...] = ("customer_id",)
    missing_city: str = "UNKNOWN"


@dataclass(frozen=True)
class ProductRules:
    """How a catalogue snapshot becomes the product dimension."""

    dedupe_on: tuple[str, ...] = ("product_id",)


@dataclass(frozen=True)
class SourceRules:
    """How the drops of a further source become its Silver table; all other columns stay text."""

    table: str
    drop_null_columns: tuple[str, ...]
    dedupe_on: tuple[str, ...]
    timestamp_column: str
    timestamp_format: str = DEFAULT_FORMAT


RETURNS = SourceRules("returns", ("return_id", "order_id"), ("return_id",), "returned_at", "dd/MM/yyyy HH:mm")


@dataclass(frozen=True)
class SilverRules:
    orders: OrderRules = field(default_factory=OrderRules)
    customers: CustomerRules = field(default_factory=CustomerRules)
    products: ProductRules = field(default_factory=ProductRules)

    @classmethod
    def from_mapping(cls, m: Mapping[str, Any]) -> SilverRules:
        """Build rules from a nested mapping such as a parsed YAML file.

        Keys not given keep their defaults; list values become tuples.
        """

        def norm(d: Mapping[str, Any]) -> dict[str, Any]:
            return {k: tuple(v) if isinstance(v, list) else v for k, v in d.items()}

        return cls(
            orders=OrderRules(**norm(m.get("orders", {}))),
            customers=CustomerRules(**norm(m.get("customers", {}))),
            products=ProductRules(**norm(m.get("products", {}))),
        )


DEFAULT_RULES = SilverRules()

# Tables landed for every batch, in the order they are ingested.
RAW_TABLES: tuple[str, ...] = ("orders", "customers", "products")
