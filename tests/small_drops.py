"""Small hand-written drop tables, as frames or as a folder of stored tables."""

from __future__ import annotations

ORDERS = "order_id string, customer_id string, product_id string, quantity string, unit_price string, order_ts string, status string, channel string"
CUSTOMERS = "customer_id string, customer_name string, email string, city string, signup_date string"
PRODUCTS = "product_id string, product_name string, category string, unit_price string"
RETURNS = "return_id string, order_id string, quantity string, refund_amount string, returned_at string, reason string, carrier string"
POSITION = ", batch_date string, source_file string, line_no long"


def order(order_id, batch, customer="C1", product="P1", quantity="1.0", price="2.0", status="COMPLETED", line=2, ts=None, channel=None):
    return (order_id, customer, product, quantity, price, ts or f"{batch} 10:00:00", status, channel, batch, "orders_001.csv", line)


def customer(customer_id, batch, city="Pune", name="Ann", line=2):
    return (customer_id, name, "a@x.com", city, "2026-01-01", batch, "customers_001.csv", line)


def product(product_id, batch, category="Home", name="Lamp", line=2):
    return (product_id, name, category, "2.0", batch, "products.csv", line)


def returned(return_id, order_id, batch, at="01/05/2026 10:00", line=2):
    return (return_id, order_id, "1.0", "2.0", at, "damaged", None, batch, "returns_001_1.csv", line)


def frames(spark, orders=(), customers=(), products=()):
    given = ((orders, ORDERS), (customers, CUSTOMERS), (products, PRODUCTS))
    return [spark.createDataFrame(list(rows), schema + POSITION) for rows, schema in given]


def store(spark, folder, orders=(), customers=(), products=()):
    """Write the rows as the stored drop tables of a folder."""
    for name, frame in zip(("order_drops", "customer_drops", "product_drops"), frames(spark, orders, customers, products), strict=True):
        frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
