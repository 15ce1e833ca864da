"""Product and category reports over order lines.

Lines are aggregated per product before the join to the small product
catalog, so the hot product (a seasonal gift box on a tenth of all lines)
is combined map-side. These reports read every line: the payment status
plays no part.

Refund reports pair payments with order lines by order id. Payments are
first reduced to one row per order (payment count, amount, refund) and
lines to one row per (order, product) with a line count; the pairs are then
counted by multiplication, which gives exactly the per-pair sums without
materialising the many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import sql_text as S
from tillroll.functions.measures import is_eligible, money_sum, month_label, month_start, ratio
from tillroll.functions.ranking import top_k


def product_line_measures(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Per catalogued product with lines: times ordered, units, gross revenue."""
    per = lines.groupBy("product_id").agg(
        F.count("order_id").alias("total_times_ordered"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
        money_sum("line_total").alias("gross_revenue"),
    )
    return per.join(products.select("product_id", "product_name", "product_category"), "product_id").select(
        "product_id", "product_name", "product_category",
        "total_times_ordered", "total_units_sold", "gross_revenue",
    )


_PRODUCT_MEASURES = f"""
SELECT l.product_id, any_value(p.product_name) AS product_name,
       any_value(p.product_category) AS product_category,
       count(l.order_id) AS total_times_ordered, CAST(sum(l.quantity) AS BIGINT) AS total_units_sold,
       {S.money('sum(l.line_total)')} AS gross_revenue
FROM order_details l JOIN products p ON p.product_id = l.product_id
GROUP BY l.product_id
"""


def top_products_by_revenue(products: DataFrame, lines: DataFrame, n: int | None = 10) -> DataFrame:
    """The ``n`` products with the highest gross line revenue."""
    return top_k(
        product_line_measures(products, lines), n,
        F.col("gross_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_first(),
    )


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT * FROM ({_PRODUCT_MEASURES})
ORDER BY gross_revenue DESC NULLS LAST, product_id LIMIT 10
"""


def top_products_by_units(products: DataFrame, lines: DataFrame, n: int | None = 10) -> DataFrame:
    """The ``n`` products with the most units sold."""
    return top_k(
        product_line_measures(products, lines), n,
        F.col("total_units_sold").desc_nulls_last(), F.col("product_id").asc_nulls_first(),
    )


TOP_PRODUCTS_BY_UNITS_SQL = f"""
SELECT * FROM ({_PRODUCT_MEASURES})
ORDER BY total_units_sold DESC NULLS LAST, product_id LIMIT 10
"""


def category_performance(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, units and gross revenue per product category, compared exactly."""
    return (
        product_line_measures(products, lines)
        .groupBy("product_category")
        .agg(
            F.sum("total_times_ordered").cast("long").alias("total_times_ordered"),
            F.sum("total_units_sold").cast("long").alias("total_units_sold"),
            money_sum("gross_revenue").alias("gross_revenue"),
        )
        .orderBy(F.col("gross_revenue").desc_nulls_last(), "product_category")
    )


CATEGORY_PERFORMANCE_SQL = f"""
SELECT p.product_category, count(l.order_id) AS total_times_ordered,
       CAST(sum(l.quantity) AS BIGINT) AS total_units_sold,
       {S.money('sum(l.line_total)')} AS gross_revenue
FROM order_details l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_category
"""


def revenue_per_unit(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Gross revenue per unit sold for every product that sold."""
    return product_line_measures(products, lines).select(
        "product_id", "product_name", "total_units_sold", "gross_revenue",
        ratio("gross_revenue", "total_units_sold").alias("revenue_per_unit"),
    )


REVENUE_PER_UNIT_SQL = f"""
SELECT product_id, product_name, total_units_sold, gross_revenue,
       {S.ratio('gross_revenue', 'total_units_sold')} AS revenue_per_unit
FROM ({_PRODUCT_MEASURES})
"""


def _order_payments(tx: DataFrame) -> DataFrame:
    return (
        tx.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("transaction_id").alias("_payments"),
            F.sum("amount").alias("_amount"),
            F.sum("refund_amount").alias("_refund"),
        )
    )


def refund_hotspots(products: DataFrame, lines: DataFrame, tx: DataFrame, n: int | None = 10) -> DataFrame:
    """The ``n`` products whose orders carry the most refunds.

    Every line of an order is charged the order's whole refund and amount,
    once per payment, so a product's total can exceed the refunds actually
    paid; ``allocated_refunds`` is the version without double counting.
    All payments count, whatever their status.
    """
    # Lines are counted per (order, product) with map-side combining before
    # the shuffle, so even an order holding a large share of all lines
    # reaches the join as one row per product.
    order_lines = (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    pairs = order_lines.join(_order_payments(tx), "order_id")
    per = pairs.groupBy("product_id").agg(
        F.sum(F.col("_lines") * F.col("_payments")).alias("total_orders"),
        money_sum(F.col("_lines") * F.col("_refund")).alias("total_refund_amount"),
        money_sum(F.col("_lines") * F.col("_amount")).alias("_amount"),
    ).filter(F.col("total_refund_amount") > 0)
    return top_k(
        per.join(products.select("product_id", "product_name", "product_category"), "product_id").select(
            "product_id", "product_name", "product_category",
            F.col("total_orders").cast("long").alias("total_orders"),
            "total_refund_amount",
            ratio("total_refund_amount", "_amount", factor=100).alias("refund_rate_percentage"),
        ),
        n,
        F.col("total_refund_amount").desc_nulls_last(), F.col("product_id").asc_nulls_first(),
    )


REFUND_HOTSPOTS_SQL = f"""
SELECT l.product_id, any_value(p.product_name) AS product_name,
       any_value(p.product_category) AS product_category,
       count(t.transaction_id) AS total_orders,
       {S.money('sum(t.refund_amount)')} AS total_refund_amount,
       {S.ratio('sum(t.refund_amount)', 'sum(t.amount)', 100)} AS refund_rate_percentage
FROM transactions t
JOIN order_details l ON l.order_id = t.order_id
JOIN products p ON p.product_id = l.product_id
GROUP BY l.product_id
HAVING sum(t.refund_amount) > 0
ORDER BY total_refund_amount DESC, l.product_id LIMIT 10
"""


def _refund_share(refund, line_total, order_total):
    """A line's share of its order's refund, by its share of the order's line total, in cents."""
    r, line, total = F.col(refund), F.col(line_total), F.col(order_total)
    return F.when((r != 0) & line.isNotNull(), ratio(r * line, total))


def _refund_share_sql(r: str, line: str, total: str) -> str:
    return (
        f"CASE WHEN {r} IS NULL OR {r} = 0 OR {line} IS NULL OR {total} IS NULL OR {total} = 0 THEN NULL\n"
        f"     ELSE CAST(sign({r} * {line}) * sign({total})\n"
        f"          * ((2 * abs(CAST({r} * 100 AS HUGEINT) * CAST({line} * 100 AS HUGEINT))\n"
        f"              + abs(CAST({total} * 100 AS HUGEINT)))\n"
        f"             // (2 * abs(CAST({total} * 100 AS HUGEINT)))) / 100.0 AS DECIMAL(18,2)) END"
    )


def allocated_refunds(products: DataFrame, lines: DataFrame, tx: DataFrame) -> DataFrame:
    """Refunds per product, each order's refund split by the lines' share of its total.

    Each line's share is rounded half away from zero to cents, so product
    totals can differ from the true refunds by rounding cents.
    """
    refunds = (
        tx.filter(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.sum("refund_amount").alias("_r"))
    )
    # Order totals are aggregated (combined map-side) and joined back to the
    # lines: a join, unlike a window, lets adaptive execution split an order
    # that holds a large share of all lines across several tasks.
    order_totals = lines.groupBy("order_id").agg(F.sum("line_total").alias("_s"))
    shares = (
        lines.select("order_id", "product_id", "line_total")
        .join(order_totals, "order_id")
        .join(refunds, "order_id", "left")
        .withColumn(
            "_alloc",
            _refund_share("_r", "line_total", "_s"),
        )
    )
    per = shares.groupBy("product_id").agg(
        F.coalesce(F.sum("_alloc"), F.lit(0)).cast("decimal(28,2)").alias("allocated_refund")
    )
    return per.join(products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "allocated_refund"
    )


ALLOCATED_REFUNDS_SQL = f"""
WITH r AS (SELECT order_id, sum(refund_amount) AS r FROM transactions
           WHERE order_id IS NOT NULL GROUP BY order_id),
s AS (SELECT order_id, sum(line_total) AS s FROM order_details GROUP BY order_id),
a AS (
  SELECT l.product_id,
         {_refund_share_sql('r.r', 'l.line_total', 's.s')} AS alloc
  FROM order_details l JOIN s USING (order_id) LEFT JOIN r USING (order_id)
)
SELECT a.product_id, any_value(p.product_name) AS product_name,
       {S.money('coalesce(sum(a.alloc), 0)')} AS allocated_refund
FROM a JOIN products p ON p.product_id = a.product_id
GROUP BY a.product_id
"""


def product_monthly_mix(products: DataFrame, lines: DataFrame, tx: DataFrame) -> DataFrame:
    """Lines, units, revenue and unit share of each catalogued product per sales month.

    An order's sales month is the month of its earliest eligible, dated
    payment; lines of orders never paid are left out. unit_share_pct is the
    product's share of all catalogued units sold that month, which follows
    seasonal products such as gift boxes through the year. Orders are
    reduced to one row before the join, and lines are summed per (month,
    product) with map-side combining.
    """
    paid = (
        tx.filter(is_eligible("payment_status") & F.col("order_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("order_id")
        .agg(F.min(month_start("transaction_date")).alias("_month"))
    )
    per = (
        lines.join(paid, "order_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .groupBy("_month", "product_id", "product_name")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.sum("quantity").cast("long").alias("total_units_sold"),
            money_sum("line_total").alias("gross_revenue"),
        )
    )
    month_units = F.sum("total_units_sold").over(Window.partitionBy("_month"))
    return (
        per.withColumn("_month_units", month_units)
        .select(
            month_label("_month").alias("sales_month"),
            "product_id", "product_name", "total_lines", "total_units_sold", "gross_revenue",
            ratio("total_units_sold", "_month_units", factor=100).alias("unit_share_pct"),
        )
        .orderBy("sales_month", "product_id")
    )


PRODUCT_MONTHLY_MIX_SQL = f"""
WITH o AS (
  SELECT order_id, {S.month('min(transaction_date)')} AS sales_month
  FROM ({S.ELIGIBLE_TX}) WHERE order_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY order_id
), l AS (
  SELECT o.sales_month, l.product_id, p.product_name, l.quantity, l.line_total
  FROM order_details l JOIN o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
), g AS (
  SELECT sales_month, product_id, any_value(product_name) AS product_name, count(*) AS total_lines,
         CAST(sum(quantity) AS BIGINT) AS total_units_sold, {S.money('sum(line_total)')} AS gross_revenue
  FROM l GROUP BY sales_month, product_id
), m AS (SELECT sales_month, sum(quantity) AS mu FROM l GROUP BY sales_month)
SELECT g.*, {S.ratio('g.total_units_sold', 'm.mu', 100)} AS unit_share_pct
FROM g JOIN m USING (sales_month)
"""


def product_relaunch_comparison(products: DataFrame, lines: DataFrame, tx: DataFrame) -> DataFrame:
    """Products sold under a name that more than one product id carries, month by month.

    When a product is relaunched under a new id its name stays, so the
    versions can be set side by side: per (name, sales month, product id)
    lines, units, gross revenue and allocated_refund (each order's refunds
    over all its payments, split across its lines by their share of the
    order's line total, as in ``allocated_refunds``), with each id's first
    sales month. An order's sales month is the month of its earliest
    eligible, dated payment; lines of orders never paid are left out.
    Lines are cut down to the shared-name products before the order joins,
    and orders are reduced to one row each.
    """
    shared = products.groupBy("product_name").agg(F.count(F.lit(1)).alias("_ids")).filter(F.col("_ids") > 1)
    versions = products.select("product_id", "product_name").join(shared.select("product_name"), "product_name")
    paid_month = F.when(
        is_eligible("payment_status") & F.col("transaction_date").isNotNull(), month_start("transaction_date")
    )
    orders = (
        tx.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(paid_month).alias("_month"), F.sum("refund_amount").alias("_r"))
        .filter(F.col("_month").isNotNull())
    )
    order_totals = lines.groupBy("order_id").agg(F.sum("line_total").alias("_s"))
    per = (
        lines.select("order_id", "product_id", "quantity", "line_total")
        .join(versions, "product_id")
        .join(orders, "order_id")
        .join(order_totals, "order_id")
        .groupBy("product_name", "_month", "product_id")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.sum("quantity").cast("long").alias("total_units_sold"),
            money_sum("line_total").alias("gross_revenue"),
            F.coalesce(F.sum(_refund_share("_r", "line_total", "_s")), F.lit(0))
            .cast("decimal(28,2)").alias("allocated_refund"),
        )
    )
    # One row per product and month: a small result, so the window is cheap.
    first = F.min("_month").over(Window.partitionBy("product_id"))
    return per.select(
        "product_name", month_label("_month").alias("sales_month"), "product_id",
        month_label(first).alias("first_sales_month"),
        "total_lines", "total_units_sold", "gross_revenue", "allocated_refund",
    ).orderBy("product_name", "sales_month", "product_id")


PRODUCT_RELAUNCH_COMPARISON_SQL = f"""
WITH v AS (SELECT product_id, product_name FROM products WHERE product_name IN
             (SELECT product_name FROM products GROUP BY product_name HAVING count(*) > 1)),
o AS (SELECT order_id,
             min(CASE WHEN {S.ELIGIBLE} AND transaction_date IS NOT NULL
                      THEN date_trunc('month', transaction_date) END) AS m,
             sum(refund_amount) AS r
      FROM transactions WHERE order_id IS NOT NULL GROUP BY order_id),
s AS (SELECT order_id, sum(line_total) AS s FROM order_details GROUP BY order_id),
a AS (SELECT v.product_name, l.product_id, o.m, l.quantity, l.line_total,
             {_refund_share_sql('o.r', 'l.line_total', 's.s')} AS alloc
      FROM order_details l JOIN v ON v.product_id = l.product_id JOIN o ON o.order_id = l.order_id
           JOIN s ON s.order_id = l.order_id
      WHERE o.m IS NOT NULL),
g AS (SELECT product_name, {S.month('m')} AS sales_month, product_id, count(*) AS total_lines,
             CAST(sum(quantity) AS BIGINT) AS total_units_sold, {S.money('sum(line_total)')} AS gross_revenue,
             {S.money('coalesce(sum(alloc), 0)')} AS allocated_refund
      FROM a GROUP BY product_name, sales_month, product_id)
SELECT product_name, sales_month, product_id,
       min(sales_month) OVER (PARTITION BY product_id) AS first_sales_month,
       total_lines, total_units_sold, gross_revenue, allocated_refund
FROM g
"""


def first_paid_channel(tx: DataFrame) -> DataFrame:
    """One row per paid order: the channel and month (``_month``) of its first eligible payment.

    The first payment is the one with the smallest transaction id among the
    order's eligible, dated payments (ids are issued in arrival order).
    Found with two hash aggregations and a join on the unique transaction
    id, so no aggregate has to carry a string buffer; copies count once.
    """
    paid = tx.filter(
        is_eligible("payment_status") & F.col("order_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    first = paid.groupBy("order_id").agg(F.min("transaction_id").alias("transaction_id"))
    return (
        paid.select("transaction_id", "order_id", "channel", month_start("transaction_date").alias("_month"))
        .join(first, ["order_id", "transaction_id"])
        .select("order_id", "channel", "_month")
        .distinct()
    )


def category_channel_mix(products: DataFrame, lines: DataFrame, tx: DataFrame) -> DataFrame:
    """Lines, units and gross line revenue per sales month, product category and channel.

    An order's channel and month are those of its first eligible, dated
    payment: the smallest transaction id, as ids are issued in arrival
    order. channel_share_pct is the channel's share of the category's gross
    line revenue that month, which shows which categories sell online.
    Lines of orders never paid are left out; copies of a payment count once.
    Lines are first summed per (order, product) with map-side combining, so
    a very large order reaches the order join as one row per product.
    """
    per_product = lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum("line_total").alias("_value"),
    )
    per = (
        per_product.join(first_paid_channel(tx), "order_id")
        .join(products.select("product_id", "product_category"), "product_id")
        .groupBy("_month", "product_category", "channel")
        .agg(
            F.sum("_lines").alias("total_lines"),
            F.sum("_units").cast("long").alias("total_units_sold"),
            money_sum("_value").alias("gross_revenue"),
        )
    )
    # One row per (month, category, channel): a small result.
    category_gross = F.sum("gross_revenue").over(Window.partitionBy("_month", "product_category"))
    return (
        per.withColumn("_category_gross", category_gross.cast("decimal(28,2)"))
        .select(
            month_label("_month").alias("sales_month"), "product_category", "channel",
            "total_lines", "total_units_sold", "gross_revenue",
            ratio("gross_revenue", "_category_gross", factor=100).alias("channel_share_pct"),
        )
        .orderBy("sales_month", F.col("product_category").asc_nulls_first(), "channel")
    )


CATEGORY_CHANNEL_MIX_SQL = f"""
WITH e AS (SELECT * FROM ({S.ELIGIBLE_TX}) WHERE order_id IS NOT NULL AND transaction_date IS NOT NULL),
f AS (SELECT order_id, min(transaction_id) AS tid FROM e GROUP BY order_id),
o AS (SELECT DISTINCT e.order_id, e.channel, date_trunc('month', e.transaction_date) AS m
      FROM e JOIN f ON f.order_id = e.order_id AND f.tid = e.transaction_id),
g AS (SELECT {S.month('o.m')} AS sales_month, p.product_category, o.channel, count(*) AS total_lines,
             CAST(sum(l.quantity) AS BIGINT) AS total_units_sold, {S.money('sum(l.line_total)')} AS gross_revenue
      FROM order_details l JOIN o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
      GROUP BY 1, 2, 3)
SELECT *, {S.ratio('gross_revenue', 'sum(gross_revenue) OVER (PARTITION BY sales_month, product_category)', 100)}
       AS channel_share_pct
FROM g
"""


def basket_size_by_channel(lines: DataFrame, tx: DataFrame) -> DataFrame:
    """Basket size per sales channel: lines, units and line value per paid order.

    An order's channel is that of its first eligible payment
    (``first_paid_channel``); orders without lines or never paid are left
    out. Per channel: paid_orders, total_lines, total_units_sold,
    gross_revenue (line totals), and per order avg_lines, avg_units and
    avg_order_value. Lines are summed per order with map-side combining
    before the join, so a very large order reaches it as one row.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum("line_total").alias("_value"),
    )
    per = (
        per_order.join(first_paid_channel(tx).select("order_id", "channel"), "order_id")
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("paid_orders"),
            F.sum("_lines").alias("total_lines"),
            F.sum("_units").cast("long").alias("total_units_sold"),
            money_sum("_value").alias("gross_revenue"),
        )
    )
    return per.select(
        "channel", "paid_orders", "total_lines", "total_units_sold", "gross_revenue",
        ratio("total_lines", "paid_orders").alias("avg_lines"),
        ratio("total_units_sold", "paid_orders").alias("avg_units"),
        ratio("gross_revenue", "paid_orders").alias("avg_order_value"),
    ).orderBy("channel")


BASKET_SIZE_BY_CHANNEL_SQL = f"""
WITH e AS (SELECT * FROM ({S.ELIGIBLE_TX}) WHERE order_id IS NOT NULL AND transaction_date IS NOT NULL),
f AS (SELECT order_id, min(transaction_id) AS tid FROM e GROUP BY order_id),
o AS (SELECT DISTINCT e.order_id, e.channel FROM e JOIN f ON f.order_id = e.order_id AND f.tid = e.transaction_id),
b AS (SELECT order_id, count(*) AS n, sum(quantity) AS u, sum(line_total) AS v FROM order_details GROUP BY order_id),
g AS (SELECT o.channel, count(*) AS paid_orders, CAST(sum(b.n) AS BIGINT) AS total_lines,
             CAST(sum(b.u) AS BIGINT) AS total_units_sold, {S.money('sum(b.v)')} AS gross_revenue
      FROM b JOIN o ON o.order_id = b.order_id GROUP BY o.channel)
SELECT *, {S.ratio('total_lines', 'paid_orders')} AS avg_lines,
       {S.ratio('total_units_sold', 'paid_orders')} AS avg_units,
       {S.ratio('gross_revenue', 'paid_orders')} AS avg_order_value
FROM g
"""
