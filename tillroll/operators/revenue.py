"""Revenue and refund reports over eligible payments.

All reports here expect transactions cleaned by ``clean_transactions`` and
apply the eligibility rule themselves. They share one aggregation core,
``sliced_revenue``: payments, gross, refunds, net, refund percentage and
average payment value for any grouping. Groups are computed with partial
(map-side) aggregation, so a hot key such as one busy channel costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import sql_text as S
from tillroll.functions.measures import (
    difference,
    folded,
    is_eligible,
    is_failed_or_cancelled,
    money_sum,
    month_label,
    month_start,
    ratio,
    with_growth,
)


def _eligible(tx: DataFrame) -> DataFrame:
    return tx.filter(is_eligible("payment_status"))


SUMS = ("total_transactions", "gross_revenue", "total_refunds", "amounts")


def revenue_sums(tx: DataFrame, *keys) -> DataFrame:
    """Eligible payments summed up by ``keys``; ``tx`` may hold payments or sums of finer keys."""
    if set(SUMS) <= set(tx.columns):
        count, money = (lambda c: F.sum(c).cast("long")), money_sum
        sums = [count(SUMS[0]), money(SUMS[1]), money(SUMS[2]), count(SUMS[3])]
    else:
        tx = _eligible(tx)
        sums = [F.count("transaction_id"), money_sum("amount"), money_sum("refund_amount"), F.count("amount")]
    return tx.groupBy(*keys).agg(*[c.alias(name) for c, name in zip(sums, SUMS, strict=True)])


def dashboard_sums(tx: DataFrame) -> DataFrame:
    """Revenue sums by month, channel, payment method and store: a small table that stands in for the payments.

    ``sliced_revenue`` and every report built on it, and the store reports,
    take it in place of the payments and give the same result.
    """
    return revenue_sums(tx, month_start("transaction_date").alias("transaction_date"), "channel", "payment_method", "store_id")


def _measures(keys: list[str]) -> list[Column]:
    return [
        *keys,
        "total_transactions",
        "gross_revenue",
        "total_refunds",
        difference("gross_revenue", "total_refunds").alias("net_revenue"),
        ratio("total_refunds", "gross_revenue", factor=100).alias("refund_percentage"),
        ratio("gross_revenue", "amounts").alias("average_transaction_value"),
    ]


def sliced_revenue(tx: DataFrame, by=("store_id", "channel", "sales_month"), where: Column | None = None) -> DataFrame:
    """Revenue measures for any slice of eligible payments.

    ``by`` may name any transaction column and ``sales_month`` (the month of
    the payment, ``yyyy-MM``); ``where`` is an optional extra filter, such as
    the dashboard's slicers. Measures: total_transactions, gross_revenue,
    total_refunds, net_revenue, refund_percentage, average_transaction_value.
    """
    rows = tx if where is None else tx.filter(where)
    keys = list(by)
    if "sales_month" in keys:
        rows = rows.withColumn("_month", month_start("transaction_date"))
        group = [("_month" if k == "sales_month" else k) for k in keys]
    else:
        group = keys
    agg = revenue_sums(rows, *group)
    if "sales_month" in keys:
        agg = agg.withColumn("sales_month", month_label("_month"))
    return agg.select(*_measures(keys))


SLICED_REVENUE_SQL = f"""
SELECT store_id, channel, {S.month('transaction_date')} AS sales_month,
       count(transaction_id) AS total_transactions,
       {S.money('sum(amount)')} AS gross_revenue,
       {S.money('sum(refund_amount)')} AS total_refunds,
       {S.money('sum(amount) - sum(refund_amount)')} AS net_revenue,
       {S.ratio('sum(refund_amount)', 'sum(amount)', 100)} AS refund_percentage,
       {S.ratio('sum(amount)', 'count(amount)')} AS average_transaction_value
FROM ({S.ELIGIBLE_TX}) GROUP BY ALL
"""


def channel_payment_performance(tx: DataFrame) -> DataFrame:
    """Revenue measures per (channel, payment method), best net revenue first."""
    return sliced_revenue(tx, ["channel", "payment_method"]).orderBy(
        F.col("net_revenue").desc_nulls_last(), "channel", "payment_method"
    )


CHANNEL_PAYMENT_PERFORMANCE_SQL = f"""
SELECT channel, payment_method,
       count(transaction_id) AS total_transactions,
       {S.money('sum(amount)')} AS gross_revenue,
       {S.money('sum(refund_amount)')} AS total_refunds,
       {S.money('sum(amount) - sum(refund_amount)')} AS net_revenue,
       {S.ratio('sum(refund_amount)', 'sum(amount)', 100)} AS refund_percentage,
       {S.ratio('sum(amount)', 'count(amount)')} AS average_transaction_value
FROM ({S.ELIGIBLE_TX}) GROUP BY channel, payment_method
"""


def monthly_sales_trend(tx: DataFrame) -> DataFrame:
    """Revenue measures per calendar month, oldest first.

    avg_order_value is per payment, not per order. Payments without a date
    form one row with a NULL month.
    """
    return (
        sliced_revenue(tx, ["sales_month"])
        .select(
            "sales_month", "total_transactions", "gross_revenue", "total_refunds", "net_revenue",
            F.col("average_transaction_value").alias("avg_order_value"),
        )
        .orderBy(F.col("sales_month").asc_nulls_first())
    )


MONTHLY_SALES_TREND_SQL = f"""
SELECT {S.month('transaction_date')} AS sales_month,
       count(transaction_id) AS total_transactions,
       {S.money('sum(amount)')} AS gross_revenue,
       {S.money('sum(refund_amount)')} AS total_refunds,
       {S.money('sum(amount) - sum(refund_amount)')} AS net_revenue,
       {S.ratio('sum(amount)', 'count(amount)')} AS avg_order_value
FROM ({S.ELIGIBLE_TX}) GROUP BY 1
"""


def executive_kpis(tx: DataFrame) -> DataFrame:
    """One row of headline figures over eligible payments."""
    return (
        _eligible(tx)
        .agg(
            money_sum("amount").alias("gross_revenue"),
            money_sum("refund_amount").alias("total_refunds"),
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("total_customers"),
        )
        .select(
            "gross_revenue", "total_refunds",
            difference("gross_revenue", "total_refunds").alias("net_revenue"),
            "total_orders", "total_customers",
        )
    )


EXECUTIVE_KPIS_SQL = f"""
SELECT {S.money('sum(amount)')} AS gross_revenue,
       {S.money('sum(refund_amount)')} AS total_refunds,
       {S.money('sum(amount) - sum(refund_amount)')} AS net_revenue,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers
FROM ({S.ELIGIBLE_TX})
"""


def monthly_kpis(tx: DataFrame) -> DataFrame:
    """Headline figures per calendar month; NULL dates form one NULL month."""
    rows = _eligible(tx).withColumn("_month", month_start("transaction_date"))
    return (
        rows.groupBy("_month")
        .agg(
            money_sum("amount").alias("gross_revenue"),
            money_sum("refund_amount").alias("total_refunds"),
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("total_customers"),
        )
        .select(
            month_label("_month").alias("sales_month"),
            "gross_revenue", "total_refunds",
            difference("gross_revenue", "total_refunds").alias("net_revenue"),
            "total_orders", "total_customers",
        )
        .orderBy(F.col("sales_month").asc_nulls_first())
    )


MONTHLY_KPIS_SQL = f"""
SELECT {S.month('transaction_date')} AS sales_month,
       {S.money('sum(amount)')} AS gross_revenue,
       {S.money('sum(refund_amount)')} AS total_refunds,
       {S.money('sum(amount) - sum(refund_amount)')} AS net_revenue,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers
FROM ({S.ELIGIBLE_TX}) GROUP BY 1
"""


def net_revenue_by_channel(tx: DataFrame) -> DataFrame:
    """Net revenue per channel, highest first."""
    return (
        sliced_revenue(tx, ["channel"]).select("channel", "net_revenue")
        .orderBy(F.col("net_revenue").desc_nulls_last(), "channel")
    )


NET_REVENUE_BY_CHANNEL_SQL = f"""
SELECT channel, {S.money('sum(amount) - sum(refund_amount)')} AS net_revenue
FROM ({S.ELIGIBLE_TX}) GROUP BY channel
"""


def gross_vs_refunds_by_channel(tx: DataFrame) -> DataFrame:
    """Gross revenue beside refunds per channel."""
    return (
        sliced_revenue(tx, ["channel"]).select("channel", "gross_revenue", "total_refunds")
        .orderBy(F.col("gross_revenue").desc_nulls_last(), "channel")
    )


GROSS_VS_REFUNDS_BY_CHANNEL_SQL = f"""
SELECT channel, {S.money('sum(amount)')} AS gross_revenue,
       {S.money('sum(refund_amount)')} AS total_refunds
FROM ({S.ELIGIBLE_TX}) GROUP BY channel
"""


def revenue_by_payment_method(tx: DataFrame) -> DataFrame:
    """Gross and net revenue per payment method, with its share of all gross.

    The share divides by the total over the grouped result (a handful of
    rows), so no second pass over the payments is needed.
    """
    per = sliced_revenue(tx, ["payment_method"])
    total = F.sum("gross_revenue").over(Window.partitionBy())
    return (
        per.select(
            "payment_method", "gross_revenue", "net_revenue",
            total.cast("decimal(28,2)").alias("_total"),
        )
        .select(
            "payment_method", "gross_revenue", "net_revenue",
            ratio("gross_revenue", "_total", factor=100).alias("gross_share_pct"),
        )
        .orderBy(F.col("gross_revenue").desc_nulls_last(), "payment_method")
    )


REVENUE_BY_PAYMENT_METHOD_SQL = f"""
WITH m AS (
  SELECT payment_method, sum(amount) AS g, sum(amount) - sum(refund_amount) AS n
  FROM ({S.ELIGIBLE_TX}) GROUP BY payment_method
), t AS (SELECT sum(amount) AS total FROM ({S.ELIGIBLE_TX}))
SELECT payment_method, {S.money('g')} AS gross_revenue, {S.money('n')} AS net_revenue,
       {S.ratio('g', 'total', 100)} AS gross_share_pct
FROM m, t
"""


def avg_transaction_value_by_channel(tx: DataFrame) -> DataFrame:
    """Mean payment amount per channel, from exact sums and counts."""
    return sliced_revenue(tx, ["channel"]).select("channel", "average_transaction_value")


AVG_TRANSACTION_VALUE_BY_CHANNEL_SQL = f"""
SELECT channel, {S.ratio('sum(amount)', 'count(amount)')} AS average_transaction_value
FROM ({S.ELIGIBLE_TX}) GROUP BY channel
"""


def refund_rate_by_channel(tx: DataFrame) -> DataFrame:
    """Refunds as a percentage of gross revenue per channel."""
    return sliced_revenue(tx, ["channel"]).select("channel", "refund_percentage")


REFUND_RATE_BY_CHANNEL_SQL = f"""
SELECT channel, {S.ratio('sum(refund_amount)', 'sum(amount)', 100)} AS refund_percentage
FROM ({S.ELIGIBLE_TX}) GROUP BY channel
"""


def _net_by(tx: DataFrame, *keys: str) -> DataFrame:
    rows = _eligible(tx).filter(F.col("transaction_date").isNotNull())
    rows = rows.withColumn("_month", month_start("transaction_date"))
    return rows.groupBy(*keys, "_month").agg(
        money_sum("amount").alias("_gross"), money_sum("refund_amount").alias("_refunds")
    )


def monthly_revenue_growth(tx: DataFrame) -> DataFrame:
    """Net revenue per month and its growth against the previous calendar month."""
    per = _net_by(tx).withColumn("net_revenue", difference("_gross", "_refunds"))
    return (
        with_growth(per, "net_revenue", [])
        .select(
            month_label("_month").alias("sales_month"),
            "net_revenue", "previous_net_revenue", "growth_pct",
        )
        .orderBy("sales_month")
    )


MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', transaction_date) AS mo, sum(amount) - sum(refund_amount) AS net
  FROM ({S.ELIGIBLE_TX}) WHERE transaction_date IS NOT NULL GROUP BY 1
)
SELECT {S.month('a.mo')} AS sales_month, {S.money('a.net')} AS net_revenue,
       {S.money('b.net')} AS previous_net_revenue,
       {S.ratio('a.net - b.net', 'b.net', 100)} AS growth_pct
FROM m a LEFT JOIN m b ON b.mo = a.mo - INTERVAL 1 MONTH
"""


def channel_growth(tx: DataFrame) -> DataFrame:
    """Net revenue per channel and month, with growth against the channel's previous month."""
    per = _net_by(tx, "channel").withColumn("net_revenue", difference("_gross", "_refunds"))
    return (
        with_growth(per, "net_revenue", ["channel"])
        .select(
            "channel", month_label("_month").alias("sales_month"),
            "net_revenue", "previous_net_revenue", "growth_pct",
        )
        .orderBy("channel", "sales_month")
    )


CHANNEL_GROWTH_SQL = f"""
WITH m AS (
  SELECT channel, date_trunc('month', transaction_date) AS mo,
         sum(amount) - sum(refund_amount) AS net
  FROM ({S.ELIGIBLE_TX}) WHERE transaction_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.channel, {S.month('a.mo')} AS sales_month, {S.money('a.net')} AS net_revenue,
       {S.money('b.net')} AS previous_net_revenue,
       {S.ratio('a.net - b.net', 'b.net', 100)} AS growth_pct
FROM m a LEFT JOIN m b
  ON b.channel IS NOT DISTINCT FROM a.channel AND b.mo = a.mo - INTERVAL 1 MONTH
"""


def channel_mix_by_month(tx: DataFrame) -> DataFrame:
    """Each channel's share of its month's net revenue."""
    per = _net_by(tx, "channel")
    month = Window.partitionBy("_month")
    month_net = (F.sum("_gross").over(month) - F.sum("_refunds").over(month)).cast("decimal(28,2)")
    return (
        per.select(
            month_label("_month").alias("sales_month"),
            "channel",
            difference("_gross", "_refunds").alias("net_revenue"),
            month_net.alias("month_net_revenue"),
        )
        .withColumn("share_pct", ratio("net_revenue", "month_net_revenue", factor=100))
        .orderBy("sales_month", "channel")
    )


CHANNEL_MIX_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT {S.month('transaction_date')} AS sales_month, channel,
         sum(amount) - sum(refund_amount) AS net
  FROM ({S.ELIGIBLE_TX}) WHERE transaction_date IS NOT NULL GROUP BY 1, 2
), m AS (
  SELECT {S.month('transaction_date')} AS sales_month, sum(amount) - sum(refund_amount) AS mnet
  FROM ({S.ELIGIBLE_TX}) WHERE transaction_date IS NOT NULL GROUP BY 1
)
SELECT c.sales_month, c.channel, {S.money('c.net')} AS net_revenue,
       {S.money('m.mnet')} AS month_net_revenue, {S.ratio('c.net', 'm.mnet', 100)} AS share_pct
FROM c JOIN m USING (sales_month)
"""


def payment_failure_rate_by_method(tx: DataFrame) -> DataFrame:
    """Share of payment attempts per method that failed or were cancelled (all rows)."""
    return (
        tx.groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(is_failed_or_cancelled("payment_status")).alias("failed_or_cancelled"),
            F.count_if(F.col("payment_status").isNull()).alias("unknown_status"),
        )
        .withColumn("failure_pct", ratio("failed_or_cancelled", "attempts", factor=100))
    )


PAYMENT_FAILURE_RATE_BY_METHOD_SQL = f"""
SELECT payment_method, count(*) AS attempts,
       count(*) FILTER (WHERE lower(trim(payment_status, ' ')) IN ('failed', 'cancelled'))
         AS failed_or_cancelled,
       count(*) FILTER (WHERE payment_status IS NULL) AS unknown_status,
       {S.ratio("count(*) FILTER (WHERE lower(trim(payment_status, ' ')) IN ('failed', 'cancelled'))",
                'count(*)', 100)} AS failure_pct
FROM ({S.CLEAN_TX}) GROUP BY payment_method
"""


def failed_payment_recovery(tx: DataFrame) -> DataFrame:
    """Of orders with a failed attempt, how many still got an eligible payment.

    One pass per order (flags and eligible amount), then one global row.
    """
    eligible = is_eligible("payment_status")
    per_order = (
        tx.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.bool_or(F.coalesce(folded("payment_status") == "failed", F.lit(False))).alias("failed"),
            F.bool_or(eligible).alias("paid"),
            F.sum(F.when(eligible, F.col("amount"))).alias("paid_amount"),
        )
    )
    recovered = F.col("failed") & F.col("paid")
    return (
        per_order.agg(
            F.count_if("failed").alias("orders_with_failure"),
            F.count_if(recovered).alias("recovered_orders"),
            money_sum(F.when(recovered, F.col("paid_amount"))).alias("recovered_amount"),
        )
        .select(
            "orders_with_failure", "recovered_orders",
            ratio("recovered_orders", "orders_with_failure", factor=100).alias("recovery_pct"),
            "recovered_amount",
        )
    )


FAILED_PAYMENT_RECOVERY_SQL = f"""
WITH o AS (
  SELECT order_id,
         bool_or(lower(trim(payment_status, ' ')) = 'failed') AS failed,
         bool_or({S.ELIGIBLE}) AS paid,
         sum(amount) FILTER (WHERE {S.ELIGIBLE}) AS paid_amount
  FROM transactions WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT count(*) FILTER (WHERE failed) AS orders_with_failure,
       count(*) FILTER (WHERE failed AND paid) AS recovered_orders,
       {S.ratio('count(*) FILTER (WHERE failed AND paid)', 'count(*) FILTER (WHERE failed)', 100)}
         AS recovery_pct,
       {S.money('sum(paid_amount) FILTER (WHERE failed AND paid)')} AS recovered_amount
FROM o
"""


def approx_monthly_buyers(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per month from mergeable HLL sketches.

    A sketch per month is built with partial aggregation, so no shuffle of
    customer ids is needed; sketches of days or partitions can also be kept
    and merged later with ``hll_union_agg``. Small months are counted exactly
    by the sketch's list mode; with lg_config_k = 14 the relative standard
    error is under 1%.
    """
    rows = _eligible(tx).filter(
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
    ).withColumn("_month", month_start("transaction_date"))
    return rows.groupBy("_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("approx_buyers")
    ).select(month_label("_month").alias("sales_month"), "approx_buyers").orderBy("sales_month")


def buyer_sketches(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HLL sketch of buying customers per day, to store and merge later.

    Days already sketched never need to be read again: a refresh sketches
    only the new days and ``approx_buyers_from_sketches`` unions the stored
    sketches into any coarser period.
    """
    rows = _eligible(tx).filter(
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    return rows.groupBy(F.col("transaction_date").cast("date").alias("sales_date")).agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("buyers_sketch")
    )


def approx_buyers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Approximate distinct buyers per month from stored daily sketches."""
    return (
        sketches.groupBy(month_start("sales_date").alias("_month"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers_sketch")).alias("approx_buyers"))
        .select(month_label("_month").alias("sales_month"), "approx_buyers")
        .orderBy("sales_month")
    )


def approx_amount_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per channel.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    it aggregates partially on every partition; the rank error is at most
    1/accuracy of the group's rows.
    """
    rows = _eligible(tx).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("channel").agg(q.alias("q")).select(
        "channel",
        F.col("q")[0].cast("decimal(18,2)").alias("p50_amount"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90_amount"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99_amount"),
    )


def guest_revenue_share(tx: DataFrame, guest_ids=(100,)) -> DataFrame:
    """Revenue per month from the shared guest account(s), identified and unknown buyers.

    buyer_type is 'guest' for the shared walk-in accounts, 'unknown' for a
    NULL customer id and 'identified' otherwise. share_of_gross_pct is the
    type's share of the month's gross revenue. Shows how much revenue the
    customer reports (RFM, cohorts) cannot attribute to a person.
    """
    cid = F.col("customer_id")
    kind = (
        F.when(cid.isNull(), F.lit("unknown"))
        .when(cid.isin(*guest_ids), F.lit("guest"))
        .otherwise(F.lit("identified"))
    )
    rows = (
        _eligible(tx).filter(F.col("transaction_date").isNotNull())
        .withColumn("_month", month_start("transaction_date"))
        .withColumn("buyer_type", kind)
    )
    per = revenue_sums(rows, "_month", "buyer_type")
    month_gross = F.sum("gross_revenue").over(Window.partitionBy("_month")).cast("decimal(28,2)")
    return (
        per.withColumn("_month_gross", month_gross)
        .select(
            month_label("_month").alias("sales_month"),
            "buyer_type", "total_transactions", "gross_revenue",
            difference("gross_revenue", "total_refunds").alias("net_revenue"),
            ratio("gross_revenue", "_month_gross", factor=100).alias("share_of_gross_pct"),
        )
        .orderBy("sales_month", "buyer_type")
    )


GUEST_REVENUE_SHARE_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'unknown' WHEN customer_id IN (100) THEN 'guest'
                 ELSE 'identified' END AS buyer_type
  FROM ({S.ELIGIBLE_TX}) WHERE transaction_date IS NOT NULL
), g AS (
  SELECT {S.month('transaction_date')} AS sales_month, buyer_type,
         count(transaction_id) AS total_transactions, sum(amount) AS gross,
         sum(amount) - sum(refund_amount) AS net
  FROM t GROUP BY 1, 2
), m AS (SELECT {S.month('transaction_date')} AS sales_month, sum(amount) AS mg FROM t GROUP BY 1)
SELECT g.sales_month, g.buyer_type, g.total_transactions, {S.money('g.gross')} AS gross_revenue,
       {S.money('g.net')} AS net_revenue, {S.ratio('g.gross', 'm.mg', 100)} AS share_of_gross_pct
FROM g JOIN m USING (sales_month)
"""


def split_payment_profile(tx: DataFrame) -> DataFrame:
    """Paid orders by how many eligible payments settled them.

    Per order with at least one eligible payment: the number of eligible
    payment rows and of distinct payment methods among them. Output per
    payments_per_order: orders, orders paid with two or more methods, and
    the amount they paid. Shows how common split and repeated payments are.
    """
    per_order = (
        _eligible(tx).filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payments_per_order"),
            F.count_distinct("payment_method").alias("_methods"),
            F.sum("amount").alias("_paid"),
        )
    )
    return (
        per_order.groupBy("payments_per_order")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("_methods") >= 2).alias("multi_method_orders"),
            money_sum("_paid").alias("paid_amount"),
        )
        .orderBy("payments_per_order")
    )


SPLIT_PAYMENT_PROFILE_SQL = f"""
WITH o AS (
  SELECT order_id, count(*) AS n, count(DISTINCT payment_method) AS methods, sum(amount) AS paid
  FROM ({S.ELIGIBLE_TX}) WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT n AS payments_per_order, count(*) AS orders,
       count(*) FILTER (WHERE methods >= 2) AS multi_method_orders, {S.money('sum(paid)')} AS paid_amount
FROM o GROUP BY n
"""


def month_end_restatement(tx: DataFrame, receipts: DataFrame) -> DataFrame:
    """Net revenue per month as known when the month ended, and with the payments received later.

    Copies of a payment count once. A payment without a known time of receipt counts as received in time.
    """
    paid = tx.filter(is_eligible("payment_status") & F.col("transaction_date").isNotNull())
    paid = paid.select("transaction_id", "transaction_date", "amount", "refund_amount").dropDuplicates(["transaction_id"])
    month = month_start("transaction_date")
    late = F.coalesce(F.col("received_at") >= F.add_months(month, 1).cast("timestamp_ntz"), F.lit(False))
    net = F.coalesce("amount", F.lit(0)) - F.coalesce("refund_amount", F.lit(0))
    per = paid.join(receipts, "transaction_id", "left").groupBy(month.alias("_month")).agg(
        money_sum(F.when(late, 0).otherwise(net)).alias("reported_net_revenue"),
        F.count_if(late).alias("late_payments"),
        money_sum(net).alias("final_net_revenue"),
    )
    change = difference("final_net_revenue", "reported_net_revenue")
    return per.select(
        month_label("_month").alias("sales_month"), "reported_net_revenue", "late_payments", "final_net_revenue",
        ratio(change, "reported_net_revenue", factor=100).cast("decimal(28,2)").alias("restated_pct"),
    )


MONTH_END_RESTATEMENT_SQL = f"""
WITH p AS (SELECT DISTINCT ON (transaction_id) * FROM ({S.ELIGIBLE_TX}) WHERE transaction_date IS NOT NULL),
n AS (SELECT {S.month('transaction_date')} AS sales_month, coalesce(amount, 0) - coalesce(refund_amount, 0) AS net,
             coalesce({S.month('received_at')} > {S.month('transaction_date')}, false) AS late
      FROM p LEFT JOIN payment_receipts r ON r.transaction_id = p.transaction_id),
g AS (SELECT sales_month, {S.money('coalesce(sum(net) FILTER (WHERE NOT late), 0)')} AS reported,
             count(*) FILTER (WHERE late) AS late_payments, {S.money('sum(net)')} AS final FROM n GROUP BY 1)
SELECT sales_month, reported, late_payments, final, {S.ratio('final - reported', 'reported', 100)} AS restated_pct FROM g
"""
