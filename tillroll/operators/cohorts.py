"""Acquisition cohorts and retention.

A customer's cohort is the month of their first eligible payment. Activity
is reduced to distinct (customer, month) pairs first, at most one row per
customer and month, so the cohort window per customer stays tiny even for
the shared guest account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import sql_text as S
from tillroll.functions.measures import is_eligible, month_label, month_start, ratio


def customer_cohorts(tx: DataFrame) -> DataFrame:
    """Each customer's first purchase month; NULL ids form one row."""
    return (
        tx.filter(is_eligible("payment_status"))
        .groupBy("customer_id")
        .agg(F.min(month_start("transaction_date")).alias("_cohort"))
        .select("customer_id", month_label("_cohort").alias("cohort_month"))
    )


CUSTOMER_COHORTS_SQL = f"""
SELECT customer_id, {S.month('min(transaction_date)')} AS cohort_month
FROM ({S.ELIGIBLE_TX}) GROUP BY customer_id
"""


def _activity(tx: DataFrame) -> DataFrame:
    months = (
        tx.filter(
            is_eligible("payment_status")
            & F.col("customer_id").isNotNull()
            & F.col("transaction_date").isNotNull()
        )
        .select("customer_id", month_start("transaction_date").alias("_activity"))
        .distinct()
    )
    first = F.min("_activity").over(Window.partitionBy("customer_id"))
    return months.withColumn("_cohort", first)


def customer_activity(tx: DataFrame) -> DataFrame:
    """Every month each identified customer bought, tagged with their cohort month."""
    return _activity(tx).select(
        month_label("_cohort").alias("cohort_month"),
        month_label("_activity").alias("activity_month"),
        "customer_id",
    )


CUSTOMER_ACTIVITY_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_id, {S.month('transaction_date')} AS activity_month
  FROM ({S.ELIGIBLE_TX}) WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT min(activity_month) OVER (PARTITION BY customer_id) AS cohort_month, activity_month, customer_id
FROM a
"""


def _retention(tx: DataFrame) -> DataFrame:
    return _activity(tx).groupBy("_cohort", "_activity").agg(
        F.count(F.lit(1)).alias("active_customers")
    )


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Active customers per (cohort month, activity month); empty cells absent."""
    return (
        _retention(tx)
        .select(
            month_label("_cohort").alias("cohort_month"),
            month_label("_activity").alias("activity_month"),
            "active_customers",
        )
        .orderBy("cohort_month", "activity_month")
    )


COHORT_RETENTION_SQL = f"""
WITH a AS ({CUSTOMER_ACTIVITY_SQL})
SELECT cohort_month, activity_month, count(DISTINCT customer_id) AS active_customers
FROM a GROUP BY ALL
"""


def cohort_retention_rate(tx: DataFrame) -> DataFrame:
    """Cohort retention with months since acquisition and percentage of month zero."""
    cells = _retention(tx)
    months = F.months_between("_activity", "_cohort").cast("int")
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("_cohort")
    )
    return (
        cells.withColumn("months_since_first", months)
        .withColumn("cohort_size", size)
        .select(
            month_label("_cohort").alias("cohort_month"),
            month_label("_activity").alias("activity_month"),
            "months_since_first", "active_customers", "cohort_size",
            ratio("active_customers", "cohort_size", factor=100).alias("retention_pct"),
        )
        .orderBy("cohort_month", "activity_month")
    )


COHORT_RETENTION_RATE_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL}),
z AS (SELECT cohort_month, active_customers AS cohort_size FROM r WHERE cohort_month = activity_month)
SELECT r.cohort_month, r.activity_month,
       CAST(date_diff('month', CAST(r.cohort_month || '-01' AS DATE), CAST(r.activity_month || '-01' AS DATE))
            AS INTEGER) AS months_since_first,
       r.active_customers, z.cohort_size,
       {S.ratio('r.active_customers', 'z.cohort_size', 100)} AS retention_pct
FROM r JOIN z USING (cohort_month)
"""
