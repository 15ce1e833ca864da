"""Customer dimension cleanup and customer-level reports.

The raw customer export repeats some ids (a later row with a newer email).
``dedupe_customers`` keeps one whole row per id, so joining payments to
customers never fans out. Per-customer aggregates are always computed before
the join to the dimension, and top-k lists are cut after the join, so orphan
ids cannot take places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import sql_text as S
from tillroll.functions.measures import (
    date_literal,
    days_between,
    difference,
    is_eligible,
    money_sum,
    month_label,
    month_start,
    ratio,
)
from tillroll.functions.ranking import top_k
from tillroll.operators import rfm as rfm_ops

# One row per customer id: the row that sorts first by its other columns,
# NULL first, as Spark orders structs.
DEDUPED_CUSTOMERS = """
SELECT * FROM customers QUALIFY row_number() OVER (
  PARTITION BY customer_id ORDER BY first_name NULLS FIRST, last_name NULLS FIRST,
  email NULLS FIRST, city NULLS FIRST, province NULLS FIRST) = 1
"""


def dedupe_customers(customers: DataFrame, *per_id: Column) -> DataFrame:
    """One row per customer id, with what ``per_id`` sums up over its rows; a repeated id keeps one of them whole.

    The kept row is the smallest by its column values, so the choice is
    deterministic. Spark plans this as a sort-based aggregation (the values
    are strings), which also combines rows before the shuffle.
    """
    cols = [c for c in customers.columns if c != "customer_id"]
    return (
        customers.groupBy("customer_id")
        .agg(F.min(F.struct(*cols)).alias("_row"), *per_id)
        .select("customer_id", "_row.*", F.expr("* EXCEPT (customer_id, _row)"))
    )


def _full_name(sep: str = ""):
    return F.concat_ws(sep, "first_name", "last_name")


def _top_known_customers(per: DataFrame, customers: DataFrame, n: int | None, order, labels) -> DataFrame:
    """Top ``n`` per-customer rows among ids present in ``customers``, with dimension labels.

    Membership is checked against the distinct customer ids (a hash
    aggregation on one long column); only the ``n`` winners are then looked
    up in the dimension, where a repeated id keeps the row that
    ``dedupe_customers`` would keep.
    """
    top = top_k(per.join(customers.select("customer_id").distinct(), "customer_id"), n, *order)
    row = F.min(F.struct(*[c for c in customers.columns if c != "customer_id"])).alias("_row")
    found = top.join(customers, "customer_id").groupBy(*top.columns).agg(row)
    return found.select(*top.columns, *[f"_row.{label}" for label in labels]).orderBy(*order)


def customer_lifetime_value(customers: DataFrame, tx: DataFrame, n: int | None = 20, name_separator: str = "") -> DataFrame:
    """The ``n`` known customers with the highest gross spend over eligible payments."""
    per = (
        tx.filter(is_eligible("payment_status") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            money_sum("amount").alias("lifetime_spend"),
            F.max("transaction_date").cast("date").alias("last_purchase_date"),
        )
    )
    order = [F.col("lifetime_spend").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]
    labelled = _top_known_customers(
        per, customers.withColumn("customer_name", _full_name(name_separator)), n, order,
        ["customer_name", "city"],
    )
    return labelled.select(
        "customer_id", "customer_name", "city", "total_orders", "lifetime_spend", "last_purchase_date"
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH d AS ({DEDUPED_CUSTOMERS})
SELECT t.customer_id, concat_ws('', any_value(d.first_name), any_value(d.last_name)) AS customer_name,
       any_value(d.city) AS city,
       count(DISTINCT t.order_id) AS total_orders, {S.money('sum(t.amount)')} AS lifetime_spend,
       CAST(max(t.transaction_date) AS DATE) AS last_purchase_date
FROM ({S.ELIGIBLE_TX}) t JOIN d ON d.customer_id = t.customer_id
GROUP BY t.customer_id
ORDER BY lifetime_spend DESC NULLS LAST, t.customer_id ASC NULLS FIRST
LIMIT 20
"""


def churn_risk(customers: DataFrame, tx: DataFrame, as_of, inactive_days: int = 90, n: int | None = 20, name_separator: str = "") -> DataFrame:
    """The ``n`` biggest spenders whose last purchase is over ``inactive_days`` before ``as_of``."""
    per = (
        tx.filter(is_eligible("payment_status") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last_purchase_date"),
            money_sum("amount").alias("historical_spend"),
        )
        .withColumn(
            "days_since_last_order",
            days_between(F.col("last_purchase_date").cast("date"), date_literal(as_of)),
        )
        .filter(F.col("days_since_last_order") > inactive_days)
    )
    order = [F.col("historical_spend").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]
    labelled = _top_known_customers(
        per, customers.withColumn("customer_name", _full_name(name_separator)), n, order,
        ["customer_name", "email"],
    )
    return labelled.select(
        "customer_id", "customer_name", "email", "last_purchase_date", "days_since_last_order",
        "historical_spend",
    )


CHURN_RISK_SQL = f"""
WITH d AS ({DEDUPED_CUSTOMERS}),
p AS (
  SELECT customer_id, max(transaction_date) AS last_purchase_date,
         CAST(date_diff('day', CAST(max(transaction_date) AS DATE), DATE '2027-01-01') AS INTEGER)
           AS days_since_last_order,
         {S.money('sum(amount)')} AS historical_spend
  FROM ({S.ELIGIBLE_TX}) WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT p.customer_id, concat_ws('', d.first_name, d.last_name) AS customer_name, d.email,
       p.last_purchase_date, p.days_since_last_order, p.historical_spend
FROM p JOIN d ON d.customer_id = p.customer_id
WHERE p.days_since_last_order > 90
ORDER BY p.historical_spend DESC NULLS LAST, p.customer_id
LIMIT 20
"""


def repeat_purchase_rate(tx: DataFrame) -> DataFrame:
    """Share of identified buyers with two or more distinct orders."""
    per = (
        tx.filter(is_eligible("payment_status") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return per.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
    ).withColumn("repeat_purchase_rate_pct", ratio("repeat_buyers", "buyers", factor=100))


REPEAT_PURCHASE_RATE_SQL = f"""
WITH p AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders
  FROM ({S.ELIGIBLE_TX}) WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       {S.ratio('count(*) FILTER (WHERE orders >= 2)', 'count(*)', 100)} AS repeat_purchase_rate_pct
FROM p
"""


def reactivation_rate(tx: DataFrame, start, end, inactive_days: int = 90) -> DataFrame:
    """Of customers inactive over ``inactive_days`` at ``start``, the share who bought in [start, end)."""
    s = date_literal(start)
    e = date_literal(end)
    ts = F.col("transaction_date")
    per = (
        tx.filter(is_eligible("payment_status") & F.col("customer_id").isNotNull() & ts.isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(F.when(ts < s.cast("timestamp_ntz"), ts)).alias("_last_before"),
            F.bool_or((ts >= s.cast("timestamp_ntz")) & (ts < e.cast("timestamp_ntz"))).alias("_back"),
        )
    )
    inactive = days_between(F.col("_last_before").cast("date"), s) > inactive_days
    return per.agg(
        F.count_if(inactive).alias("inactive_customers"),
        F.count_if(inactive & F.col("_back")).alias("reactivated_customers"),
    ).withColumn(
        "reactivation_rate_pct", ratio("reactivated_customers", "inactive_customers", factor=100)
    )


REACTIVATION_RATE_SQL = f"""
WITH p AS (
  SELECT customer_id,
         max(transaction_date) FILTER (WHERE transaction_date < TIMESTAMP '2026-01-01') AS last_before,
         bool_or(transaction_date >= TIMESTAMP '2026-01-01' AND transaction_date < TIMESTAMP '2027-01-01') AS back
  FROM ({S.ELIGIBLE_TX})
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY customer_id
), i AS (
  SELECT * FROM p WHERE date_diff('day', CAST(last_before AS DATE), DATE '2026-01-01') > 90
)
SELECT count(*) AS inactive_customers, count(*) FILTER (WHERE back) AS reactivated_customers,
       {S.ratio('count(*) FILTER (WHERE back)', 'count(*)', 100)} AS reactivation_rate_pct
FROM i
"""


def customer_360(tx: DataFrame, as_of) -> DataFrame:
    """One profile per buying customer: cohort, orders, spend, last purchase, RFM segment.

    The profile measures and the RFM measures come from one aggregation per
    customer; the NULL-customer row takes part in the tiling and is dropped
    afterwards.
    """
    measures = rfm_ops.customer_measures(
        tx,
        as_of,
        F.min(month_start("transaction_date")).alias("_cohort"),
        money_sum("refund_amount").alias("_refunds"),
    )
    scored = rfm_ops.label(rfm_ops.score(measures))
    return scored.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        month_label("_cohort").alias("cohort_month"),
        F.col("_last").alias("last_purchase_date"),
        F.col("frequency").alias("total_orders"),
        F.col("monetary").alias("gross_spend"),
        difference("monetary", "_refunds").alias("net_spend"),
        "rfm_total_score",
        "customer_segment",
    )


CUSTOMER_360_SQL = rfm_ops.RFM_SCORES_CTE + f"""
, p AS (
  SELECT customer_id, {S.month('min(transaction_date)')} AS cohort_month,
         CAST(max(transaction_date) AS DATE) AS last_purchase_date,
         count(DISTINCT order_id) AS total_orders, {S.money('sum(amount)')} AS gross_spend,
         {S.money('sum(amount) - sum(refund_amount)')} AS net_spend
  FROM ({S.ELIGIBLE_TX}) WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT p.*, c.rfm_total_score, c.customer_segment FROM p JOIN c USING (customer_id)
"""


def winback_audience(customers: DataFrame, products: DataFrame, lines: DataFrame, tx: DataFrame, as_of, inactive_days: int = 90) -> DataFrame:
    """Every usable address of customers whose last purchase is over ``inactive_days`` before ``as_of``.

    An address is trimmed and lower-cased; it needs one ``@`` with something on
    both sides. The favourite product has the most units in orders that the
    customer paid for (ties: the smallest id). Lines are only read for inactive
    customers, so busy accounts such as the guests' drop out before any join.
    """
    paid = tx.filter(is_eligible("payment_status") & F.col("customer_id").isNotNull())
    away = (
        paid.groupBy("customer_id")
        .agg(F.max("transaction_date").cast("date").alias("_last"), money_sum("amount").alias("historical_spend"))
        .withColumn("days_since_last_order", days_between("_last", date_literal(as_of)))
        .filter(F.col("days_since_last_order") > inactive_days)
    )
    email = F.lower(F.trim("email"))
    addresses = customers.select("customer_id", email.alias("email")).filter(F.col("email").rlike(r"\A[^@]+@[^@]+\z")).distinct()
    reachable = addresses.join(away, "customer_id")

    orders = paid.join(reachable.select("customer_id").distinct(), "customer_id").select("customer_id", "order_id").distinct()
    units = (
        lines.join(products.select("product_id").distinct(), "product_id")
        .join(orders, "order_id")
        .groupBy("customer_id", "product_id").agg(F.sum("quantity").alias("_units"))
    )
    best = F.max(F.struct("_units", (-F.col("product_id")).alias("_id")))
    favourite = units.groupBy("customer_id").agg(best.alias("_best"))
    return reachable.join(favourite, "customer_id", "left").select(
        "customer_id", "email", "days_since_last_order", "historical_spend",
        (-F.col("_best._id")).alias("favourite_product_id"),
    )


WINBACK_AUDIENCE_SQL = f"""
WITH e AS (SELECT * FROM ({S.ELIGIBLE_TX}) WHERE customer_id IS NOT NULL),
a AS (SELECT customer_id, {S.money('sum(amount)')} AS historical_spend,
             CAST(date_diff('day', CAST(max(transaction_date) AS DATE), DATE '2027-01-01') AS INTEGER) AS days
      FROM e GROUP BY customer_id HAVING days > 90),
m AS (SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS email FROM customers
      WHERE length(email) - length(replace(email, '@', '')) = 1
        AND length(split_part(trim(email, ' '), '@', 1)) > 0 AND length(split_part(trim(email, ' '), '@', 2)) > 0),
u AS (SELECT o.customer_id, l.product_id, sum(l.quantity) AS units
      FROM (SELECT DISTINCT customer_id, order_id FROM e) o JOIN order_details l ON l.order_id = o.order_id
      WHERE l.product_id IN (SELECT product_id FROM products) GROUP BY ALL),
f AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, product_id) = 1)
SELECT m.customer_id, m.email, a.days AS days_since_last_order, a.historical_spend, f.product_id AS favourite_product_id
FROM m JOIN a ON a.customer_id = m.customer_id LEFT JOIN f ON f.customer_id = m.customer_id
"""


def revenue_growth_drivers(tx: DataFrame, guest_ids=(100,)) -> DataFrame:
    """Each year's change in revenue by new, returned, grown, shrunk and lost customers.

    Payments without a customer and those of guest accounts form the driver
    'Unidentified'. Years whose preceding year has no payments are left out.
    """
    buyer = F.when(~F.col("customer_id").isin(*guest_ids), F.col("customer_id"))
    years = (
        tx.where(is_eligible("payment_status") & F.col("transaction_date").isNotNull())
        .groupBy(buyer.alias("buyer"), F.year("transaction_date").alias("year"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("paid"))
        .withColumn("first", F.min("year").over(Window.partitionBy("buyer")))  # a row per year
    )
    # A year's revenue counts for that year and as the previous revenue of the next.
    roles = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    now, before = F.when(F.col("later") == 0, F.col("paid")), F.when(F.col("later") == 1, F.col("paid"))
    per = years.select("*", roles).groupBy("buyer", "first", (F.col("year") + F.col("later")).alias("sales_year")).agg(
        F.sum(now).alias("now"), F.sum(before).alias("before")
    )
    driver = (
        F.when(F.col("buyer").isNull(), "Unidentified").when(F.col("now").isNull(), "Lost")
        .when(F.col("first") == F.col("sales_year"), "New").when(F.col("before").isNull(), "Returned")
        .when(F.col("now") < F.col("before"), "Shrunk").otherwise("Grown")
    )
    drivers = per.groupBy("sales_year", driver.alias("driver")).agg(
        F.count("buyer").alias("_buyers"), F.sum("before").alias("_before"), F.sum("now").alias("_now")
    )
    year = Window.partitionBy("sales_year")  # at most six rows
    both = F.max("_before").over(year).isNotNull() & F.max("_now").over(year).isNotNull()
    before, now = (F.coalesce(c, F.lit(0)).cast("decimal(28,2)") for c in ("_before", "_now"))
    return drivers.withColumn("_both", both).where("_both").select(
        "sales_year", "driver", F.when(F.col("driver") != "Unidentified", F.col("_buyers")).alias("customers"),
        before.alias("previous_revenue"), now.alias("revenue"), difference(now, before).alias("revenue_change"),
    )


REVENUE_GROWTH_DRIVERS_SQL = f"""
WITH e AS (SELECT CASE WHEN customer_id <> 100 THEN customer_id END AS buyer, year(transaction_date) AS y, coalesce(amount, 0) AS amount
           FROM ({S.ELIGIBLE_TX}) WHERE transaction_date IS NOT NULL),
ys AS (SELECT DISTINCT y FROM e WHERE y - 1 IN (SELECT y FROM e)),
c AS (SELECT ys.y AS sales_year, buyer, min(e.y) AS first_year, count(*) FILTER (WHERE e.y = ys.y) AS n_now,
             count(*) FILTER (WHERE e.y = ys.y - 1) AS n_before,
             coalesce(sum(amount) FILTER (WHERE e.y = ys.y), 0) AS now,
             coalesce(sum(amount) FILTER (WHERE e.y = ys.y - 1), 0) AS before
      FROM e JOIN ys ON e.y <= ys.y GROUP BY ALL),
d AS (SELECT *, CASE WHEN buyer IS NULL THEN 'Unidentified' WHEN n_now = 0 THEN 'Lost' WHEN first_year = sales_year THEN 'New'
                     WHEN n_before = 0 THEN 'Returned' WHEN now < before THEN 'Shrunk' ELSE 'Grown' END AS driver
      FROM c WHERE n_now + n_before > 0)
SELECT CAST(sales_year AS INT) AS sales_year, driver, CASE WHEN driver <> 'Unidentified' THEN count(*) END AS customers,
       {S.money('sum(before)')} AS previous_revenue, {S.money('sum(now)')} AS revenue, {S.money('sum(now) - sum(before)')} AS revenue_change
FROM d GROUP BY sales_year, driver
"""
