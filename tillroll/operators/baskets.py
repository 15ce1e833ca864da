"""Products that are bought together.

An order lists each product once, however many lines or units it has. The
products of an order are gathered as a set, which the catalog bounds, and its
pairs are counted before anything else is shuffled. So neither a very large
order nor a product on every tenth line slows a task down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import ratio


def products_bought_together(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Every pair of catalogued products found in one order, with its lift.

    lift compares the orders with both products to what chance would give
    (1: no relation), from the orders with either one and all orders with any
    catalogued product. Lines without an order are left out.
    """
    known = lines.filter(F.col("order_id").isNotNull()).join(products.select("product_id").distinct(), "product_id")
    baskets = known.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("ids"))
    # A product paired with itself counts the orders that have it; the pair without products counts all orders.
    pairs = F.flatten(
        F.transform("ids", lambda a: F.transform(F.filter("ids", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    nobody = F.array(F.struct(F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b")))
    counts = baskets.select(F.explode(F.concat(pairs, nobody)).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("n"))

    alone = F.when(F.col("a") == F.col("b"), F.col("n"))
    counts = counts.select(
        "a", "b", "n",
        F.max(alone).over(Window.partitionBy("a")).alias("orders_a"),
        F.max(alone).over(Window.partitionBy("b")).alias("orders_b"),
        # One row for each pair of the catalog: small enough for a single task.
        F.max(F.when(F.col("a").isNull(), F.col("n"))).over(Window.partitionBy()).alias("_all"),
    )
    exact = "decimal(18,0)"
    return counts.filter(F.col("a") < F.col("b")).select(
        F.col("a").alias("product_id_a"), F.col("b").alias("product_id_b"), F.col("n").alias("orders_together"),
        "orders_a", "orders_b",
        ratio(F.col("n").cast(exact) * F.col("_all").cast(exact), F.col("orders_a").cast(exact) * F.col("orders_b").cast(exact), scale=4)
        .cast("decimal(28,4)").alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT DISTINCT order_id, product_id FROM order_details
           WHERE order_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
c AS (SELECT product_id, CAST(count(*) AS HUGEINT) AS n FROM o GROUP BY product_id),
t AS (SELECT CAST(count(DISTINCT order_id) AS HUGEINT) AS n FROM o),
p AS (SELECT x.product_id AS a, y.product_id AS b, CAST(count(*) AS HUGEINT) AS n
      FROM o x JOIN o y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT p.a AS product_id_a, p.b AS product_id_b, CAST(p.n AS BIGINT) AS orders_together,
       CAST(ca.n AS BIGINT) AS orders_a, CAST(cb.n AS BIGINT) AS orders_b,
       CAST(((2 * p.n * t.n * 10000 + ca.n * cb.n) // (2 * ca.n * cb.n)) / 10000.0 AS DECIMAL(28,4)) AS lift
FROM p JOIN c ca ON ca.product_id = p.a JOIN c cb ON cb.product_id = p.b CROSS JOIN t
"""
