"""RFM (recency, frequency, monetary) customer scoring and segments.

Per customer over eligible payments: days since the last purchase, distinct
orders and gross spend. Each measure is cut into five equal-count tiles
(``NTILE(5)``), oriented so 5 is best, and the total score names a segment.
Ties are broken by customer id, ascending with NULL first, so the tiling is
deterministic. Payments without a customer id form one row with a NULL id,
which takes part in the tiling.

The tiles are computed with ``exact_ntile``, which numbers rows inside a
range-partitioned sort instead of pulling every customer into one window
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import sql_text as S
from tillroll.functions.measures import (
    date_literal,
    days_between,
    is_eligible,
    money_sum,
    ratio,
    truncated_mean,
)
from tillroll.functions.ranking import exact_ntile
from tillroll.sources.tables import publish_view

# Segment labels, best first, and the lowest total score of the first three.
SEGMENTS = ("Champions / VIP", "Loyal Customers", "Potential Loyalists", "At Risk / Churned")
DEFAULT_THRESHOLDS = (13, 10, 7)


def customer_measures(tx: DataFrame, as_of, *extra: Column) -> DataFrame:
    """Per customer id (NULL included): recency, frequency, monetary, plus ``extra`` aggregates."""
    return (
        tx.filter(is_eligible("payment_status"))
        .groupBy("customer_id")
        .agg(
            F.max(F.col("transaction_date").cast("date")).alias("_last"),
            F.count_distinct("order_id").alias("frequency"),
            money_sum("amount").alias("monetary"),
            *extra,
        )
        .withColumn("recency", days_between("_last", date_literal(as_of)))
    )


def rfm_metrics(tx: DataFrame, as_of) -> DataFrame:
    """Recency (days to ``as_of``), frequency (distinct orders), monetary (gross spend)."""
    return customer_measures(tx, as_of).select("customer_id", "recency", "frequency", "monetary")


RFM_METRICS_SQL = f"""
SELECT customer_id,
       CAST(date_diff('day', max(CAST(transaction_date AS DATE)), DATE '2027-01-01') AS INTEGER) AS recency,
       count(DISTINCT order_id) AS frequency,
       {S.money('sum(amount)')} AS monetary
FROM ({S.ELIGIBLE_TX}) GROUP BY customer_id
"""


def score(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Add r_score, f_score and m_score (1..k, k best) to per-customer measures."""
    cid = F.col("customer_id").asc_nulls_first()
    scored = exact_ntile(metrics, k, [F.col("recency").desc_nulls_last(), cid], "r_score")
    scored = exact_ntile(scored, k, [F.col("frequency").asc_nulls_first(), cid], "f_score")
    return exact_ntile(scored, k, [F.col("monetary").asc_nulls_first(), cid], "m_score")


def segment(total: Column, thresholds=DEFAULT_THRESHOLDS) -> Column:
    champions, loyal, potential = thresholds
    return (
        F.when(total >= champions, SEGMENTS[0])
        .when(total >= loyal, SEGMENTS[1])
        .when(total >= potential, SEGMENTS[2])
        .otherwise(SEGMENTS[3])
    )


def label(scored: DataFrame, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return scored.withColumn("rfm_total_score", total).withColumn(
        "customer_segment", segment(F.col("rfm_total_score"), thresholds)
    )


RFM_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
    "rfm_total_score", "customer_segment",
]


def rfm_scores(tx: DataFrame, as_of) -> DataFrame:
    """RFM measures with their quintile scores, 5 being best."""
    return score(rfm_metrics(tx, as_of)).select(*RFM_COLUMNS[:7])


RFM_SCORES_CTE = f"""
WITH m AS ({RFM_METRICS_SQL}),
s AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency DESC NULLS LAST, customer_id ASC NULLS FIRST) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS m_score
  FROM m
),
c AS (
  SELECT *, r_score + f_score + m_score AS rfm_total_score,
    CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions / VIP'
         WHEN r_score + f_score + m_score >= 10 THEN 'Loyal Customers'
         WHEN r_score + f_score + m_score >= 7 THEN 'Potential Loyalists'
         ELSE 'At Risk / Churned' END AS customer_segment
  FROM s
)
"""

RFM_SCORES_SQL = RFM_SCORES_CTE + """
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score FROM c
"""


def rfm_customers(tx: DataFrame, as_of, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Per customer: RFM measures, scores, total score and segment."""
    return label(score(rfm_metrics(tx, as_of)), thresholds).select(*RFM_COLUMNS)


RFM_CUSTOMERS_SQL = RFM_SCORES_CTE + """
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       rfm_total_score, customer_segment FROM c
"""


def rfm_customers_view(tx: DataFrame, as_of, name: str = "rfm_customers") -> DataFrame:
    """Publish the per-customer RFM table as a SQL view and read it back by name."""
    return publish_view(rfm_customers(tx, as_of), name)


RFM_CUSTOMERS_VIEW_SQL = RFM_CUSTOMERS_SQL


def rfm_segment_summary(rfm: DataFrame, as_of=None) -> DataFrame:
    """Per segment: identified customers, mean spend and truncated mean frequency.

    ``rfm`` is the output of ``rfm_customers``; given ``as_of``, it is taken
    to be payments and scored first.

    The NULL-customer row is not counted as a customer but enters both
    means; the mean frequency keeps only its integer part.
    """
    if as_of is not None:
        rfm = rfm_customers(rfm, as_of)
    return (
        rfm.groupBy("customer_segment")
        .agg(
            F.count("customer_id").alias("total_customers"),
            F.sum("monetary").alias("_spend"),
            F.count("monetary").alias("_spenders"),
            F.sum("frequency").alias("_orders"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .select(
            "customer_segment", "total_customers",
            ratio("_spend", "_spenders").alias("avg_monetary_spend"),
            truncated_mean("_orders", "_rows").alias("avg_frequency"),
        )
        .orderBy(F.col("avg_monetary_spend").desc_nulls_last(), "customer_segment")
    )


RFM_SEGMENT_SUMMARY_SQL = RFM_SCORES_CTE + f"""
SELECT customer_segment, count(customer_id) AS total_customers,
       {S.ratio('sum(monetary)', 'count(monetary)')} AS avg_monetary_spend,
       CAST(sum(frequency) // count(*) AS DECIMAL(18,1)) AS avg_frequency
FROM c GROUP BY customer_segment
"""


def rfm_segment_distribution(rfm: DataFrame, as_of=None) -> DataFrame:
    """Per segment over identified customers: size, share, true mean spend and frequency.

    ``rfm`` is the output of ``rfm_customers``; given ``as_of``, it is taken
    to be payments and scored first.
    """
    if as_of is not None:
        rfm = rfm_customers(rfm, as_of)
    per = (
        rfm.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("monetary").alias("_spend"),
            F.count("monetary").alias("_spenders"),
            F.sum("frequency").alias("_orders"),
        )
    )
    everyone = F.sum("total_customers").over(Window.partitionBy())
    return per.withColumn("_all", everyone).select(
        "customer_segment", "total_customers",
        ratio("total_customers", "_all", factor=100).alias("customer_share_pct"),
        ratio("_spend", "_spenders").alias("avg_monetary"),
        ratio("_orders", "total_customers").alias("avg_frequency"),
    )


RFM_SEGMENT_DISTRIBUTION_SQL = RFM_SCORES_CTE + f"""
, d AS (SELECT * FROM c WHERE customer_id IS NOT NULL)
SELECT customer_segment, count(*) AS total_customers,
       {S.ratio('count(*)', '(SELECT count(*) FROM d)', 100)} AS customer_share_pct,
       {S.ratio('sum(monetary)', 'count(monetary)')} AS avg_monetary,
       {S.ratio('sum(frequency)', 'count(*)')} AS avg_frequency
FROM d GROUP BY customer_segment
"""


def snapshot(tx: DataFrame, at) -> DataFrame:
    """rfm_customers as it stood at ``at``: only payments dated before it."""
    at_col = date_literal(at)
    before = tx.filter(F.col("transaction_date") < at_col.cast("timestamp_ntz"))
    return rfm_customers(before, at)


def rfm_migration(tx: DataFrame, start, end) -> DataFrame:
    """Identified customers per (segment at ``start``, segment at ``end``).

    Customers absent from the start snapshot come from 'New'. Both snapshots
    are one row per customer, so the join is a balanced shuffle join.
    """
    old = snapshot(tx, start).filter(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("customer_segment").alias("from_segment")
    )
    new = snapshot(tx, end).filter(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("customer_segment").alias("to_segment")
    )
    return (
        new.join(old, "customer_id", "left")
        .groupBy(F.coalesce("from_segment", F.lit("New")).alias("from_segment"), "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def _snapshot_sql(at: str) -> str:
    rows = f"SELECT * FROM ({S.ELIGIBLE_TX}) WHERE transaction_date < TIMESTAMP '{at}'"
    return f"""
SELECT customer_id,
  CASE WHEN r + f + m >= 13 THEN 'Champions / VIP' WHEN r + f + m >= 10 THEN 'Loyal Customers'
       WHEN r + f + m >= 7 THEN 'Potential Loyalists' ELSE 'At Risk / Churned' END AS seg
FROM (
  SELECT customer_id,
    ntile(5) OVER (ORDER BY recency DESC NULLS LAST, customer_id ASC NULLS FIRST) AS r,
    ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS f,
    ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS m
  FROM (
    SELECT customer_id,
           date_diff('day', max(CAST(transaction_date AS DATE)), DATE '{at}') AS recency,
           count(DISTINCT order_id) AS frequency, sum(amount) AS monetary
    FROM ({rows}) GROUP BY customer_id
  )
)"""


RFM_MIGRATION_SQL = f"""
WITH a AS ({_snapshot_sql('2026-01-01')}), b AS ({_snapshot_sql('2027-01-01')})
SELECT coalesce(a.seg, 'New') AS from_segment, b.seg AS to_segment, count(*) AS customers
FROM b LEFT JOIN a ON a.customer_id = b.customer_id
WHERE b.customer_id IS NOT NULL
GROUP BY ALL
"""
