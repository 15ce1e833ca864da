"""Declared schemas of the retailer's raw exports.

Files are always read with these schemas, never with an inferred one, so a
changed export fails loudly instead of silently changing column types.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRANSACTIONS = _schema(
    ("transaction_id", LongType()),
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("store_id", LongType()),
    ("transaction_date", TimestampNTZType()),
    ("channel", StringType()),
    ("payment_method", StringType()),
    ("payment_status", StringType()),
    ("amount", MONEY),
    ("refund_amount", MONEY),
)

ORDER_DETAILS = _schema(
    ("order_detail_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("line_total", MONEY),
)

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("province", StringType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("product_category", StringType()),
)

STORES = _schema(
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("city", StringType()),
    ("province", StringType()),
    ("region", StringType()),
    ("opened_date", DateType()),
)

SUPPLIERS = _schema(
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
    ("supplier_type", StringType()),
    ("city", StringType()),
)

SHIPMENTS = _schema(
    ("shipment_id", LongType()),
    ("order_id", LongType()),
    ("supplier_id", LongType()),
    ("ship_date", DateType()),
    ("delivery_date", DateType()),
    ("delivery_status", StringType()),
)

PAYMENT_RECEIPTS = _schema(("transaction_id", LongType()), ("received_at", TimestampNTZType()))

SHIPMENT_TERMS = _schema(("shipment_id", LongType()), ("promised_date", DateType()), ("shipping_cost", MONEY))

STOCK_LOTS = _schema(
    ("lot_id", LongType()),
    ("store_id", LongType()),
    ("product_id", LongType()),
    ("supplier_id", LongType()),
    ("received_date", DateType()),
    ("best_before", DateType()),
    ("units_received", IntegerType()),
    ("unit_cost", MONEY),
)

STOCK_MOVEMENTS = _schema(
    ("movement_id", LongType()),
    ("lot_id", LongType()),
    ("moved_at", TimestampNTZType()),
    ("movement_type", StringType()),
    ("units", IntegerType()),
)

SCHEMAS = {
    "transactions": TRANSACTIONS,
    "order_details": ORDER_DETAILS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "stores": STORES,
    "suppliers": SUPPLIERS,
    "shipments": SHIPMENTS,
    "payment_receipts": PAYMENT_RECEIPTS,
    "shipment_terms": SHIPMENT_TERMS,
    "stock_lots": STOCK_LOTS,
    "stock_movements": STOCK_MOVEMENTS,
}
