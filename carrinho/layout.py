"""Column layout of the sales feed and the eight keyed tables split from it.

These names are fixed by the feed's producer (including its spelling of
``lenght``) and by the table layouts downstream consumers read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 40 columns of the wide sales feed, in the feed's layout, with the types
# the Parquet export carries. Purchase time, shipping limit, price and freight
# arrive as text and are parsed by the cleaning step.
FEED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_status", T.StringType()),
    ("order_purchase_timestamp", T.StringType()),
    ("order_approved_at", T.TimestampNTZType()),
    ("order_delivered_carrier_date", T.TimestampNTZType()),
    ("order_delivered_customer_date", T.TimestampNTZType()),
    ("order_estimated_delivery_date", T.TimestampNTZType()),
    ("order_item_id", T.IntegerType()),
    ("shipping_limit_date", T.StringType()),
    ("price", T.StringType()),
    ("freight_value", T.StringType()),
    ("customer_unique_id", T.StringType()),
    ("customer_zip_code_prefix", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
    ("seller_id", T.StringType()),
    ("seller_zip_code_prefix", T.StringType()),
    ("seller_city", T.StringType()),
    ("seller_state", T.StringType()),
    ("product_id", T.StringType()),
    ("product_category_name", T.StringType()),
    ("product_category_name_english", T.StringType()),
    ("product_name_lenght", T.IntegerType()),
    ("product_description_lenght", T.IntegerType()),
    ("product_photos_qty", T.IntegerType()),
    ("product_weight_g", T.IntegerType()),
    ("product_length_cm", T.IntegerType()),
    ("product_height_cm", T.IntegerType()),
    ("product_width_cm", T.IntegerType()),
    ("review_id", T.StringType()),
    ("review_score", T.IntegerType()),
    ("review_comment_title", T.StringType()),
    ("review_comment_message", T.StringType()),
    ("review_creation_date", T.TimestampNTZType()),
    ("review_answer_timestamp", T.TimestampNTZType()),
    ("payment_sequential", T.IntegerType()),
    ("payment_type", T.StringType()),
    ("payment_installments", T.IntegerType()),
    ("payment_value", T.DoubleType()),
]

FEED_COLUMN_NAMES: list[str] = [name for name, _ in FEED_COLUMNS]

FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_COLUMNS])

# Update extracts carry the feed's 40 columns behind two bookkeeping columns.
UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("extracted_at", T.TimestampNTZType(), True),
    ]
    + list(FEED_SCHEMA.fields)
)

# Cleaning renames three feed columns (feed name -> cleaned name).
CLEANING_RENAMES: dict[str, str] = {
    "order_purchase_timestamp": "order_date",
    "price": "sales_price",
    "order_status": "status",
}

# Text pattern of the feed's purchase and shipping-limit times.
FEED_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_COLUMNS = ["order_date", "shipping_limit_date"]
NUMERIC_COLUMNS = ["sales_price", "freight_value"]

# A cleaned row needs all of these.
REQUIRED_COLUMNS = ["order_id", "customer_id", "order_date", "sales_price"]

# Statuses of fulfilled orders; compared exactly (case and spaces matter).
VALID_STATUSES = ["delivered", "shipped"]


def cleaned_name(feed_name: str) -> str:
    return CLEANING_RENAMES.get(feed_name, feed_name)


CLEANED_COLUMN_NAMES: list[str] = [cleaned_name(n) for n in FEED_COLUMN_NAMES]


@dataclass(frozen=True)
class TableSpec:
    """One keyed table split from the cleaned feed.

    ``columns`` are the table's output names in order. ``sources`` maps an
    output name to the cleaned-feed column it comes from when they differ.
    ``key`` is the table's (possibly composite) key.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    sources: tuple[tuple[str, str], ...] = ()

    def source_of(self, column: str) -> str:
        return dict(self.sources).get(column, column)

    @property
    def source_columns(self) -> list[str]:
        return [self.source_of(c) for c in self.columns]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.key]


# The eight table layouts, in the order the job writes them. The first column
# is the key except for the two composite keys. orders and order_items keep
# the feed's names for the three renamed columns.
TABLE_SPECS: list[TableSpec] = [
    TableSpec(
        "customers",
        ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
        ("customer_unique_id",),
    ),
    TableSpec("geolocation", ("customer_zip_code_prefix",), ("customer_zip_code_prefix",)),
    TableSpec(
        "sellers",
        ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
        ("seller_id",),
    ),
    TableSpec(
        "products",
        (
            "product_id",
            "product_category_name",
            "product_category_name_english",
            "product_name_lenght",
            "product_description_lenght",
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        ),
        ("product_id",),
    ),
    TableSpec(
        "order_reviews",
        (
            "review_id",
            "order_id",
            "review_score",
            "review_comment_title",
            "review_comment_message",
            "review_creation_date",
            "review_answer_timestamp",
        ),
        ("review_id",),
    ),
    TableSpec(
        "order_payments",
        ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
        ("order_id", "payment_sequential"),
    ),
    TableSpec(
        "orders",
        (
            "order_id",
            "customer_id",
            "order_status",
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
        ("order_id",),
        (("order_status", "status"), ("order_purchase_timestamp", "order_date")),
    ),
    TableSpec(
        "order_items",
        ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
        ("order_id", "order_item_id"),
        (("price", "sales_price"),),
    ),
]

TABLES_BY_NAME: dict[str, TableSpec] = {spec.name: spec for spec in TABLE_SPECS}
