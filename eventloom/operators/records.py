"""Per-record stream operators: filter, map values, flat-map values, re-key.

These are narrow transformations (no shuffle). Re-keying only renames the key
column; the next join on the new key plans the one exchange it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ["partition", "offset", "user_key", "ts", "order_id", "user_id", "products", "amount"]


def valid_orders(decoded: DataFrame) -> DataFrame:
    """Decoded orders that are valid, without the ``valid`` and ``error`` columns."""
    return decoded.where(F.col("valid")).select(*ORDER_COLUMNS)


def filter_records(records: DataFrame, predicate: Column) -> DataFrame:
    """Keep the records matching ``predicate`` (SQL null counts as false)."""
    return records.where(predicate)


def expensive_orders(orders: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Orders whose own amount is strictly above ``threshold``."""
    return filter_records(orders, F.col("amount") > F.lit(threshold))


def map_values(records: DataFrame, keep: list[str], value: Column, name: str) -> DataFrame:
    """Replace the record's value by ``value``, keeping the key columns ``keep``."""
    return records.select(*keep, value.alias(name))


def order_products(orders: DataFrame) -> DataFrame:
    """Each order replaced by its product list (order and repeats kept)."""
    return map_values(orders, ["partition", "offset", "user_key", "ts"], F.col("products"), "products")


def order_product_lines(orders: DataFrame) -> DataFrame:
    """One record per product of each order, with its 0-based position.

    A product listed twice gives two rows; an empty list gives none.
    """
    return orders.select(
        "partition", "offset", F.posexplode("products").alias("position", "product"),
        "user_key", "ts",
    ).select("partition", "offset", F.col("position").cast("int").alias("position"),
             "user_key", "ts", "product")


def select_key(records: DataFrame, key: Column, name: str) -> DataFrame:
    """Re-key records: ``key`` becomes the first column, named ``name``."""
    return records.select(key.alias(name), *[c for c in records.columns if c != name])


def orders_by_order_id(orders: DataFrame) -> DataFrame:
    """Orders re-keyed from user to the payload's order id."""
    return select_key(orders, F.col("order_id"), "order_key").select(
        "order_key", "partition", "offset", "user_key", "ts", "user_id", "products", "amount")
