"""Shipment, supplier and order-level reconciliation reports.

The shipment feed re-sends parcels; rows sharing a shipment id are copies
and count once where parcels are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import sql_text as S
from tillroll.functions.measures import date_literal, days_between, difference, folded, is_eligible, money_sum, ratio

# Channels whose orders are shipped to the customer.
ONLINE_CHANNELS = ("Mobile App", "Website", "Third-Party Delivery")


def supplier_shipment_status(suppliers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipment rows per known supplier and exact delivery status spelling."""
    per = shipments.groupBy("supplier_id", "delivery_status").agg(F.count(F.lit(1)).alias("shipments"))
    return per.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id").select(
        "supplier_id", "supplier_name", "delivery_status", "shipments"
    )


SUPPLIER_SHIPMENT_STATUS_SQL = """
SELECT s.supplier_id, any_value(p.supplier_name) AS supplier_name, s.delivery_status,
       count(*) AS shipments
FROM shipments s JOIN suppliers p ON p.supplier_id = s.supplier_id
GROUP BY s.supplier_id, s.delivery_status
"""


def delivery_performance(shipments: DataFrame) -> DataFrame:
    """Per supplier: parcels, delivered parcels, mean transit days, lost or returned."""
    status = folded("delivery_status")
    delivered = F.coalesce(status == "delivered", F.lit(False))
    transit = F.when(delivered, days_between("ship_date", "delivery_date"))
    # Rows sharing a shipment id are copies of one parcel, so distinct rows
    # are the parcels; a hash aggregation that combines copies map-side.
    return (
        shipments.distinct()
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("parcels"),
            F.count_if(delivered).alias("delivered"),
            F.sum(transit).alias("_days"),
            F.count(transit).alias("_timed"),
            F.count_if(F.coalesce(status.isin("lost", "returned"), F.lit(False))).alias("lost_or_returned"),
        )
        .select(
            "supplier_id", "parcels", "delivered",
            ratio("_days", "_timed").alias("avg_transit_days"), "lost_or_returned",
        )
    )


DELIVERY_PERFORMANCE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM shipments),
d AS (SELECT *, lower(trim(delivery_status, ' ')) AS st,
             CASE WHEN lower(trim(delivery_status, ' ')) = 'delivered'
                  THEN date_diff('day', ship_date, delivery_date) END AS days FROM p)
SELECT supplier_id, count(DISTINCT shipment_id) AS parcels,
       count(*) FILTER (WHERE st = 'delivered') AS delivered,
       {S.ratio('sum(days)', 'count(days)')} AS avg_transit_days,
       count(*) FILTER (WHERE st IN ('lost', 'returned')) AS lost_or_returned
FROM d GROUP BY supplier_id
"""


def unshipped_online_orders(tx: DataFrame, shipments: DataFrame, channels=ONLINE_CHANNELS) -> DataFrame:
    """Paid online orders with no shipment record, for fulfilment follow-up."""
    orders = (
        tx.filter(
            is_eligible("payment_status") & F.col("order_id").isNotNull() & F.col("channel").isin(*channels)
        )
        .groupBy("order_id")
        .agg(F.min("transaction_date").alias("first_payment"), money_sum("amount").alias("paid_amount"))
    )
    # One row per shipped order before the anti-join, so an order with many
    # parcels cannot concentrate on one task.
    shipped = shipments.select("order_id").distinct()
    return orders.join(shipped, "order_id", "left_anti")


UNSHIPPED_ONLINE_ORDERS_SQL = f"""
SELECT order_id, min(transaction_date) AS first_payment, {S.money('sum(amount)')} AS paid_amount
FROM ({S.ELIGIBLE_TX})
WHERE order_id IS NOT NULL AND channel IN ('Mobile App', 'Website', 'Third-Party Delivery')
  AND order_id NOT IN (SELECT order_id FROM shipments WHERE order_id IS NOT NULL)
GROUP BY order_id
"""


def order_payment_reconciliation(tx: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose eligible payments differ from their line totals, or exist on one side only."""
    paid = (
        tx.filter(is_eligible("payment_status") & F.col("order_id").isNotNull())
        .groupBy("order_id").agg(money_sum("amount").alias("paid_amount"))
    )
    billed = (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(money_sum("line_total").alias("line_total_sum"))
    )
    both = billed.join(paid, "order_id", "full")
    one_sided = F.col("line_total_sum").isNull() != F.col("paid_amount").isNull()
    differ = F.col("line_total_sum") != F.col("paid_amount")
    return both.filter(one_sided | F.coalesce(differ, F.lit(False))).select(
        "order_id", "line_total_sum", "paid_amount",
        difference("paid_amount", "line_total_sum").alias("difference"),
    )


ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH l AS (SELECT order_id, sum(line_total) AS s FROM order_details
           WHERE order_id IS NOT NULL GROUP BY order_id),
p AS (SELECT order_id, sum(amount) AS a FROM ({S.ELIGIBLE_TX})
      WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(l.order_id, p.order_id) AS order_id, {S.money('l.s')} AS line_total_sum,
       {S.money('p.a')} AS paid_amount, {S.money('p.a - l.s')} AS difference
FROM l FULL JOIN p ON l.order_id = p.order_id
WHERE (l.s IS NULL) <> (p.a IS NULL) OR l.s <> p.a
"""


def fulfilment_lead_time(tx: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per supplier: days from an order's first eligible payment to each parcel's dispatch.

    parcels: distinct parcels of paid orders; avg_lead_days: mean of
    (ship_date - date of the first eligible payment), exact, rounded half
    away from zero to 2 places; max_lead_days; shipped_before_payment:
    parcels dispatched before the order was paid. Orders are reduced to one
    row before the join, and parcels are deduplicated by shipment id.
    """
    paid = (
        tx.filter(is_eligible("payment_status") & F.col("order_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("order_id")
        .agg(F.min("transaction_date").cast("date").alias("_paid_on"))
    )
    lead = days_between("_paid_on", "ship_date")
    return (
        shipments.distinct()
        .join(paid, "order_id")
        .withColumn("_lead", lead)
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("parcels"),
            F.sum("_lead").alias("_days"),
            F.count("_lead").alias("_timed"),
            F.max("_lead").alias("max_lead_days"),
            F.count_if(F.col("_lead") < 0).alias("shipped_before_payment"),
        )
        .select(
            "supplier_id", "parcels",
            ratio("_days", "_timed").alias("avg_lead_days"),
            "max_lead_days", "shipped_before_payment",
        )
    )


FULFILMENT_LEAD_TIME_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM shipments),
o AS (SELECT order_id, CAST(min(transaction_date) AS DATE) AS paid_on FROM ({S.ELIGIBLE_TX})
      WHERE order_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY order_id),
l AS (SELECT p.supplier_id, CAST(date_diff('day', o.paid_on, p.ship_date) AS INTEGER) AS lead
      FROM p JOIN o USING (order_id))
SELECT supplier_id, count(*) AS parcels, {S.ratio('sum(lead)', 'count(lead)')} AS avg_lead_days,
       max(lead) AS max_lead_days, count(*) FILTER (WHERE lead < 0) AS shipped_before_payment
FROM l GROUP BY supplier_id
"""


def delivery_delay_by_region(stores: DataFrame, suppliers: DataFrame, tx: DataFrame, shipments: DataFrame) -> DataFrame:
    """Transit time and late or lost parcels per store region and supplier type.

    A parcel's region is that of its order's store: the smallest known store
    id among the order's payments (online orders carry the fulfilling
    store). Parcels of orders with no known store, or of stores without a
    region, fall under a NULL region; parcels of unknown suppliers under a
    NULL supplier type. Per group: parcels (copies count once), delivered,
    avg_transit_days (dispatch to delivery of delivered parcels), delayed,
    lost, returned and late_or_lost_pct ((delayed + lost) / parcels * 100).
    Parcels are first summed per (order, supplier) with map-side combining,
    so an order with very many parcels reaches the order join as a few rows.
    """
    status = folded("delivery_status")
    delivered = F.coalesce(status == "delivered", F.lit(False))
    transit = F.when(delivered, days_between("ship_date", "delivery_date"))
    per_order = (
        shipments.distinct()
        .groupBy("order_id", "supplier_id")
        .agg(
            F.count(F.lit(1)).alias("parcels"),
            F.count_if(delivered).alias("delivered"),
            F.sum(transit).alias("_days"),
            F.count(transit).alias("_timed"),
            F.count_if(F.coalesce(status == "delayed", F.lit(False))).alias("delayed"),
            F.count_if(F.coalesce(status == "lost", F.lit(False))).alias("lost"),
            F.count_if(F.coalesce(status == "returned", F.lit(False))).alias("returned"),
        )
    )
    order_store = (
        tx.filter(F.col("order_id").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("store_id").alias("store_id"))
    )
    grouped = (
        per_order.join(order_store, "order_id", "left")
        .join(stores.select("store_id", "region"), "store_id", "left")
        .join(suppliers.select("supplier_id", "supplier_type"), "supplier_id", "left")
        .groupBy("region", "supplier_type")
        .agg(*[F.sum(c).alias(c) for c in ("parcels", "delivered", "_days", "_timed", "delayed", "lost", "returned")])
    )
    return grouped.select(
        "region", "supplier_type", "parcels", "delivered",
        ratio("_days", "_timed").alias("avg_transit_days"), "delayed", "lost", "returned",
        ratio(F.col("delayed") + F.col("lost"), "parcels", factor=100).alias("late_or_lost_pct"),
    ).orderBy(F.col("region").asc_nulls_last(), F.col("supplier_type").asc_nulls_last())


DELIVERY_DELAY_BY_REGION_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM shipments),
o AS (SELECT order_id, min(store_id) AS store_id FROM transactions
      WHERE order_id IS NOT NULL AND store_id IS NOT NULL GROUP BY order_id),
d AS (SELECT st.region, sp.supplier_type, lower(trim(p.delivery_status, ' ')) AS s,
             CASE WHEN lower(trim(p.delivery_status, ' ')) = 'delivered'
                  THEN date_diff('day', p.ship_date, p.delivery_date) END AS days
      FROM p LEFT JOIN o ON o.order_id = p.order_id
             LEFT JOIN stores st ON st.store_id = o.store_id
             LEFT JOIN suppliers sp ON sp.supplier_id = p.supplier_id)
SELECT region, supplier_type, count(*) AS parcels,
       count(*) FILTER (WHERE s = 'delivered') AS delivered,
       {S.ratio('sum(days)', 'count(days)')} AS avg_transit_days,
       count(*) FILTER (WHERE s = 'delayed') AS delayed,
       count(*) FILTER (WHERE s = 'lost') AS lost,
       count(*) FILTER (WHERE s = 'returned') AS returned,
       {S.ratio("count(*) FILTER (WHERE s IN ('delayed', 'lost'))", 'count(*)', 100)} AS late_or_lost_pct
FROM d GROUP BY region, supplier_type
"""


def on_time_delivery(shipments: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Per supplier: parcels due before ``as_of``, how many arrived by the promised date, and shipping cost.

    Due parcels that are lost, returned or still on their way are not on time. Re-sent rows count once.
    """
    parcels = shipments.dropDuplicates(["shipment_id"]).join(terms, "shipment_id", "left")
    due = F.col("promised_date") < date_literal(as_of)
    arrived = (folded("delivery_status") == "delivered") & (F.col("delivery_date") <= F.col("promised_date"))
    per = parcels.groupBy("supplier_id").agg(
        F.count_if(due).alias("due_parcels"),
        F.count_if(due & arrived).alias("on_time_parcels"),
        money_sum("shipping_cost").alias("shipping_cost"),
        F.count("shipping_cost").alias("_charged"),
    )
    return per.select(
        "supplier_id", "due_parcels", "on_time_parcels",
        ratio("on_time_parcels", "due_parcels", factor=100).alias("on_time_pct"),
        "shipping_cost", ratio("shipping_cost", "_charged").alias("cost_per_parcel"),
    )


ON_TIME_DELIVERY_SQL = f"""
WITH s AS (SELECT DISTINCT ON (shipment_id) * FROM shipments),
g AS (SELECT supplier_id, count(*) FILTER (WHERE promised_date < DATE '2027-01-01') AS due,
             count(*) FILTER (WHERE promised_date < DATE '2027-01-01' AND delivery_date <= promised_date
                              AND lower(trim(delivery_status, ' ')) = 'delivered') AS on_time,
             {S.money('sum(shipping_cost)')} AS cost, count(shipping_cost) AS charged
      FROM s LEFT JOIN shipment_terms t ON t.shipment_id = s.shipment_id GROUP BY supplier_id)
SELECT supplier_id, due, on_time, {S.ratio('on_time', 'due', 100)} AS on_time_pct, cost,
       {S.ratio('cost', 'charged')} AS cost_per_parcel FROM g
"""
