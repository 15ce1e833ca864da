"""Store and region reports over eligible payments.

Payments are aggregated per store before the join to the store table, so
the flagship store's share of rows is combined map-side and only one row per
store meets the join. Payments with no or an unknown store drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import sql_text as S
from tillroll.functions.measures import money_sum, month_label, month_start, ratio, with_growth
from tillroll.functions.ranking import top_k
from tillroll.operators.revenue import revenue_sums


def _store_sums(tx: DataFrame, *keys) -> DataFrame:
    sums = revenue_sums(tx.filter(F.col("store_id").isNotNull()), "store_id", *keys)
    return sums.withColumnsRenamed({"gross_revenue": "total_revenue", "amounts": "_amounts"}).drop("total_refunds")


def store_performance(stores: DataFrame, tx: DataFrame) -> DataFrame:
    """Payments, gross revenue and mean payment per known store, best first."""
    return (
        _store_sums(tx)
        .join(stores.select("store_id", "store_name"), "store_id")
        .select(
            "store_id", "store_name", "total_transactions", "total_revenue",
            ratio("total_revenue", "_amounts").alias("avg_order_value"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), "store_id")
    )


_STORE_PERFORMANCE = f"""
SELECT t.store_id, any_value(s.store_name) AS store_name,
       count(t.transaction_id) AS total_transactions,
       {S.money('sum(t.amount)')} AS total_revenue,
       {S.ratio('sum(t.amount)', 'count(t.amount)')} AS avg_order_value
FROM ({S.ELIGIBLE_TX}) t JOIN stores s ON s.store_id = t.store_id
GROUP BY t.store_id
"""

STORE_PERFORMANCE_SQL = _STORE_PERFORMANCE


def top_stores(stores: DataFrame, tx: DataFrame, n: int | None = 10) -> DataFrame:
    """The ``n`` stores with the highest gross revenue."""
    return top_k(
        store_performance(stores, tx), n,
        F.col("total_revenue").desc_nulls_last(), F.col("store_id").asc_nulls_first(),
    )


TOP_STORES_SQL = f"""
SELECT * FROM ({_STORE_PERFORMANCE}) ORDER BY total_revenue DESC NULLS LAST, store_id LIMIT 10
"""


def store_benchmark(stores: DataFrame, tx: DataFrame) -> DataFrame:
    """Each store's revenue rank and its revenue as a percentage of the best store's.

    The windows run over one row per store, a table bounded by the store list.
    """
    everyone = Window.partitionBy()
    return (
        store_performance(stores, tx)
        .withColumn("revenue_rank", F.rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last())))
        .withColumn("_top", F.max("total_revenue").over(everyone))
        .select(
            "store_id", "store_name", "total_revenue",
            F.col("revenue_rank").cast("int"),
            ratio("total_revenue", "_top", factor=100).alias("pct_of_top"),
        )
    )


STORE_BENCHMARK_SQL = f"""
WITH p AS ({_STORE_PERFORMANCE})
SELECT store_id, store_name, total_revenue,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       {S.ratio('total_revenue', '(SELECT max(total_revenue) FROM p)', 100)} AS pct_of_top
FROM p
"""


def store_growth(stores: DataFrame, tx: DataFrame) -> DataFrame:
    """Gross revenue per known store and month, with growth against its previous month."""
    dated = tx.filter(F.col("transaction_date").isNotNull()).withColumn(
        "_month", month_start("transaction_date")
    )
    per = _store_sums(dated, "_month").join(stores.select("store_id"), "store_id", "left_semi")
    per = per.withColumnRenamed("total_revenue", "gross_revenue")
    return (
        with_growth(per, "gross_revenue", ["store_id"])
        .select(
            "store_id", month_label("_month").alias("sales_month"),
            "gross_revenue", "previous_gross_revenue", "growth_pct",
        )
        .orderBy("store_id", "sales_month")
    )


STORE_GROWTH_SQL = f"""
WITH m AS (
  SELECT t.store_id, date_trunc('month', t.transaction_date) AS mo, sum(t.amount) AS g
  FROM ({S.ELIGIBLE_TX}) t
  WHERE t.transaction_date IS NOT NULL AND t.store_id IN (SELECT store_id FROM stores)
  GROUP BY 1, 2
)
SELECT a.store_id, {S.month('a.mo')} AS sales_month, {S.money('a.g')} AS gross_revenue,
       {S.money('b.g')} AS previous_gross_revenue, {S.ratio('a.g - b.g', 'b.g', 100)} AS growth_pct
FROM m a LEFT JOIN m b ON b.store_id = a.store_id AND b.mo = a.mo - INTERVAL 1 MONTH
"""


def regional_performance(stores: DataFrame, tx: DataFrame) -> DataFrame:
    """Store revenue measures rolled up to the store's region (NULL region one row)."""
    per_store = _store_sums(tx).join(stores.select("store_id", "region"), "store_id")
    return (
        per_store.groupBy("region")
        .agg(
            F.count_distinct("store_id").alias("stores"),
            F.sum("total_transactions").cast("long").alias("total_transactions"),
            money_sum("total_revenue").alias("total_revenue"),
            F.sum("_amounts").alias("_amounts"),
        )
        .select(
            "region", "stores", "total_transactions", "total_revenue",
            ratio("total_revenue", "_amounts").alias("avg_order_value"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), "region")
    )


REGIONAL_PERFORMANCE_SQL = f"""
SELECT s.region, count(DISTINCT t.store_id) AS stores,
       count(t.transaction_id) AS total_transactions,
       {S.money('sum(t.amount)')} AS total_revenue,
       {S.ratio('sum(t.amount)', 'count(t.amount)')} AS avg_order_value
FROM ({S.ELIGIBLE_TX}) t JOIN stores s ON s.store_id = t.store_id
GROUP BY s.region
"""


def store_opening_ramp(stores: DataFrame, tx: DataFrame) -> DataFrame:
    """Gross revenue of each known store by whole calendar months since its opening month.

    Lets stores that opened during the period be compared with established
    ones at the same age. Payments dated before the opening month (negative
    months) are kept, since they point at wrong store ids or dates.
    """
    dated = tx.filter(F.col("transaction_date").isNotNull()).withColumn(
        "_month", month_start("transaction_date")
    )
    per = _store_sums(dated, "_month")
    opened = stores.select("store_id", "store_name", F.trunc("opened_date", "month").alias("_opened"))
    return (
        per.join(opened, "store_id")
        .select(
            "store_id", "store_name",
            month_label("_opened").alias("opened_month"),
            F.months_between("_month", "_opened").cast("int").alias("months_since_open"),
            "total_transactions",
            F.col("total_revenue").alias("gross_revenue"),
        )
        .orderBy("store_id", "months_since_open")
    )


STORE_OPENING_RAMP_SQL = f"""
SELECT t.store_id, any_value(s.store_name) AS store_name,
       strftime(any_value(s.opened_date), '%Y-%m') AS opened_month,
       CAST(date_diff('month', date_trunc('month', any_value(s.opened_date)),
                      date_trunc('month', any_value(t.transaction_date))) AS INTEGER) AS months_since_open,
       count(t.transaction_id) AS total_transactions, {S.money('sum(t.amount)')} AS gross_revenue
FROM ({S.ELIGIBLE_TX}) t JOIN stores s ON s.store_id = t.store_id
WHERE t.transaction_date IS NOT NULL
GROUP BY t.store_id, date_trunc('month', t.transaction_date)
"""
