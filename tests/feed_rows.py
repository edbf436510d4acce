"""Build small feed DataFrames from a few named fields (the rest NULL)."""

from __future__ import annotations

from carrinho.layout import FEED_COLUMN_NAMES, FEED_SCHEMA, UPDATE_SCHEMA

T0 = "2018-01-02 03:04:05"


def feed_df(spark, rows: list[dict], updates: bool = False):
    schema = UPDATE_SCHEMA if updates else FEED_SCHEMA
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def line(order_id, customer_id, item, pay, status, ts=T0, ship=T0, price="9", freight="1.00", **extra):
    row = {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_item_id": item,
        "payment_sequential": pay,
        "order_status": status,
        "order_purchase_timestamp": ts,
        "shipping_limit_date": ship,
        "price": price,
        "freight_value": freight,
    }
    row.update(extra)
    return row


__all__ = ["FEED_COLUMN_NAMES", "T0", "feed_df", "line"]
