"""Order lines with everything that payments say about them.

Payments are reduced to one row per order before they meet the lines, so split
and re-sent payments never multiply a line. An order's refunds are split over
its lines as in ``products.allocated_refunds``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import sql_text as S
from tillroll.functions.measures import MONEY_SUM, clean_label, is_eligible, money_sum, month_label, month_start, ratio
from tillroll.operators.products import _refund_share, _refund_share_sql


def _with_refunds(lines: DataFrame, tx: DataFrame, how: str, *per_order: Column) -> DataFrame:
    """All lines with their refund share in ``refund_share`` and what ``per_order`` takes from the order's payments."""
    orders = tx.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("refund_amount").alias("_r"), *per_order)
    totals = lines.groupBy("order_id").agg(F.sum("line_total").alias("_s"))
    share = F.coalesce(_refund_share("_r", "line_total", "_s"), F.lit(0)).cast(MONEY_SUM)
    return lines.join(totals, "order_id", "left").join(orders, "order_id", how).withColumn("refund_share", share)


def sales_fact(products: DataFrame, lines: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per order line with its product, the order's first payment and the line's part of the refunds.

    The first payment is the eligible one with the earliest date (without a
    date: last), ties to the smallest id. Buyer, store, date and channel all
    come from that one payment; they are NULL for orders never paid.
    """
    first = F.min(F.when(is_eligible("payment_status"), F.struct(
        F.col("transaction_date").isNull().alias("undated"), "transaction_date", "transaction_id",
        "customer_id", "store_id", "channel",
    )))
    rows = _with_refunds(lines, tx, "left", first.alias("first"))
    return rows.join(products.select("product_id", "product_name", "product_category"), "product_id", "left").select(
        "order_detail_id", "order_id", "product_id", "product_name", "product_category",
        F.col("first.customer_id").alias("customer_id"), F.col("first.store_id").alias("store_id"),
        F.col("first.transaction_date").cast("date").alias("sale_date"), clean_label("first.channel").alias("channel"),
        "quantity", "line_total", "refund_share",
    )


_SHARES = f"""
r AS (SELECT order_id, sum(refund_amount) AS r, min(transaction_date) AS first_date FROM transactions
      WHERE order_id IS NOT NULL GROUP BY order_id),
s AS (SELECT order_id, sum(line_total) AS s FROM order_details GROUP BY order_id),
a AS (SELECT l.*, r.order_id IS NOT NULL AS paid, r.first_date,
             coalesce({_refund_share_sql('r.r', 'l.line_total', 's.s')}, 0) AS share
      FROM order_details l LEFT JOIN s ON s.order_id = l.order_id LEFT JOIN r ON r.order_id = l.order_id)
"""

SALES_FACT_SQL = f"""
WITH {_SHARES},
f AS (SELECT * FROM ({S.ELIGIBLE_TX}) QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY transaction_date NULLS LAST, transaction_id) = 1)
SELECT a.order_detail_id, a.order_id, a.product_id, p.product_name, p.product_category,
       f.customer_id, f.store_id, CAST(f.transaction_date AS DATE) AS sale_date, f.channel,
       a.quantity, a.line_total, {S.money('a.share')} AS refund_share
FROM a LEFT JOIN products p ON p.product_id = a.product_id LEFT JOIN f ON f.order_id = a.order_id
"""


def product_refund_trend(products: DataFrame, lines: DataFrame, tx: DataFrame) -> DataFrame:
    """Refunds, revenue and refund rate per catalogued product and month of the order's first payment.

    All payments count, whatever their status, so a product's refunds over all
    months are those of ``products.allocated_refunds``. Orders without any
    payment are left out; if no payment has a date the month is NULL.
    """
    per = (
        _with_refunds(lines, tx, "inner", F.min("transaction_date").alias("first_date"))
        .groupBy("product_id", month_start("first_date").alias("_month"))
        .agg(money_sum("refund_share").alias("allocated_refund"), money_sum("line_total").alias("gross_revenue"))
    )
    return per.join(products.select("product_id", "product_name"), "product_id").select(
        "product_id", month_label("_month").alias("order_month"), "product_name", "allocated_refund", "gross_revenue",
        ratio("allocated_refund", "gross_revenue", factor=100).cast(MONEY_SUM).alias("refund_pct"),
    )


PRODUCT_REFUND_TREND_SQL = f"""
WITH {_SHARES},
g AS (SELECT product_id, {S.month('first_date')} AS order_month, sum(share) AS refund, sum(line_total) AS gross
      FROM a WHERE paid GROUP BY ALL)
SELECT g.product_id, g.order_month, p.product_name, {S.money('refund')} AS allocated_refund,
       {S.money('gross')} AS gross_revenue, {S.ratio('refund', 'gross', 100)} AS refund_pct
FROM g JOIN products p ON p.product_id = g.product_id
"""


def product_margin(products: DataFrame, lines: DataFrame, tx: DataFrame, lots: DataFrame) -> DataFrame:
    """What each catalogued product earns on paid orders after refunds and purchase cost.

    A unit costs the average over the product's stock lots, weighted by units
    received; without a priced lot cost and margin are NULL.
    """
    sold = (
        _with_refunds(lines, tx, "inner", F.max(is_eligible("payment_status")).alias("_paid")).where("_paid")
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units_sold"),
            (F.coalesce(F.sum("line_total"), F.lit(0)) - F.sum("refund_share")).cast(MONEY_SUM).alias("net_revenue"),
        )
    )
    costs = lots.where("unit_cost IS NOT NULL").groupBy("product_id").agg(
        F.sum(F.col("units_received") * F.col("unit_cost")).cast(MONEY_SUM).alias("_cost"), F.sum("units_received").alias("_units")
    )
    rows = sold.join(products.select("product_id", "product_name"), "product_id").join(costs, "product_id", "left")
    rows = rows.withColumn("cost_of_sales", ratio(F.col("units_sold") * F.col("_cost"), "_units").cast(MONEY_SUM))
    rows = rows.withColumn("margin", (F.col("net_revenue") - F.col("cost_of_sales")).cast(MONEY_SUM))
    share = F.when(F.col("net_revenue") > 0, ratio("margin", "net_revenue", factor=100)).cast(MONEY_SUM)
    return rows.select(
        "product_id", "product_name", "units_sold", "net_revenue", "cost_of_sales", "margin", share.alias("margin_pct")
    )


PRODUCT_MARGIN_SQL = f"""
WITH {_SHARES},
e AS (SELECT DISTINCT order_id FROM ({S.ELIGIBLE_TX})),
g AS (SELECT product_id, coalesce(sum(quantity), 0) AS units, coalesce(sum(line_total), 0) - sum({S.money('share')}) AS net
      FROM a WHERE order_id IN (SELECT order_id FROM e) GROUP BY product_id),
c AS (SELECT product_id, sum(units_received * unit_cost) AS cost, sum(units_received) AS received
      FROM stock_lots WHERE unit_cost IS NOT NULL GROUP BY product_id),
m AS (SELECT p.product_id, p.product_name, units, net, {S.ratio('units * cost', 'received')} AS cost
      FROM g JOIN products p ON p.product_id = g.product_id LEFT JOIN c ON c.product_id = g.product_id)
SELECT product_id, product_name, CAST(units AS BIGINT) AS units_sold, {S.money('net')} AS net_revenue,
       {S.money('cost')} AS cost_of_sales, {S.money('net - cost')} AS margin,
       CASE WHEN net > 0 THEN {S.ratio('net - cost', 'net', 100)} END AS margin_pct
FROM m
"""
