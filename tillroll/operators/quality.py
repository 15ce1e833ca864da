"""Audit and cleaning of the raw payment feed, and star-schema checks.

Everything here reads every payment row, with no status filter: the point is
to see the feed as it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import sql_text as S
from tillroll.functions.measures import (
    EXCLUDED_STATUSES,
    clean_label,
    days_between,
    folded,
    is_eligible,
    month_label,
    month_start,
    money_sum,
    ratio,
)

TX_COLUMNS = [
    "transaction_id", "order_id", "customer_id", "store_id", "transaction_date",
    "channel", "payment_method", "payment_status", "amount", "refund_amount",
]


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Trim spaces from both ends of channel and payment method; keep all rows.

    Only U+0020 is removed: tabs, inner spaces and case stay, and the status
    keeps its spelling. Cleaning twice gives the same table.
    """
    return tx.withColumns(
        {"channel": clean_label("channel"), "payment_method": clean_label("payment_method")}
    )


def eligible_transactions(tx: DataFrame, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Cleaned payments that count as revenue.

    Drops rows whose status is NULL or, trimmed and ignoring case, one of
    ``excluded`` (failed and cancelled by default). Unknown statuses,
    repeated rows and bad amounts stay.
    """
    return clean_transactions(tx).filter(is_eligible("payment_status", excluded))


ELIGIBLE_TRANSACTIONS_SQL = S.ELIGIBLE_TX


def row_count(tx: DataFrame) -> DataFrame:
    """One row: the number of payment rows, repeats included."""
    return tx.agg(F.count(F.lit(1)).alias("total_rows"))


ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM transactions"


def invalid_amounts(tx: DataFrame) -> DataFrame:
    """One row: rows whose amount or refund is negative (zero is valid)."""
    return tx.agg(
        F.count_if((F.col("amount") < 0) | (F.col("refund_amount") < 0)).alias("invalid_amounts")
    )


INVALID_AMOUNTS_SQL = (
    "SELECT count(*) FILTER (WHERE amount < 0 OR refund_amount < 0) AS invalid_amounts FROM transactions"
)


def invalid_refunds(tx: DataFrame) -> DataFrame:
    """One row: rows refunding more than was charged (a full refund is valid)."""
    return tx.agg(F.count_if(F.col("refund_amount") > F.col("amount")).alias("invalid_refunds"))


INVALID_REFUNDS_SQL = (
    "SELECT count(*) FILTER (WHERE refund_amount > amount) AS invalid_refunds FROM transactions"
)


def data_quality_audit(tx: DataFrame) -> DataFrame:
    """One row: all rows, rows with a negative amount or refund, over-refunds."""
    return tx.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if((F.col("amount") < 0) | (F.col("refund_amount") < 0)).alias("invalid_amounts"),
        F.count_if(F.col("refund_amount") > F.col("amount")).alias("invalid_refunds"),
    )


DATA_QUALITY_AUDIT_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE amount < 0 OR refund_amount < 0) AS invalid_amounts,
       count(*) FILTER (WHERE refund_amount > amount) AS invalid_refunds
FROM transactions
"""


def payment_status_distribution(tx: DataFrame) -> DataFrame:
    """Rows per exact status spelling; NULL is one group."""
    return tx.groupBy("payment_status").agg(F.count(F.lit(1)).alias("total_count"))


PAYMENT_STATUS_DISTRIBUTION_SQL = """
SELECT payment_status, count(*) AS total_count FROM transactions GROUP BY payment_status
"""


def channel_payment_labels(tx: DataFrame) -> DataFrame:
    """The cleaned channel and payment method of every row, duplicates kept."""
    return clean_transactions(tx).select("channel", "payment_method")


CHANNEL_PAYMENT_LABELS_SQL = """
SELECT trim(channel, ' ') AS channel, trim(payment_method, ' ') AS payment_method
FROM transactions
"""


def label_profile(tx: DataFrame) -> DataFrame:
    """Each raw channel, method and status spelling with its cleaned forms.

    The three label columns are unpivoted in one scan and counted in one
    aggregation; cleaning is applied to the few distinct values only.
    """
    fields = ["channel", "payment_method", "payment_status"]
    counts = (
        tx.select(*fields)
        .unpivot([], fields, "field", "raw_value")
        .groupBy("field", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.select(
        "field",
        "raw_value",
        clean_label("raw_value").alias("cleaned_value"),
        folded("raw_value").alias("folded_value"),
        "rows",
    )


LABEL_PROFILE_SQL = """
WITH v AS (
  SELECT 'channel' AS field, channel AS raw_value FROM transactions
  UNION ALL SELECT 'payment_method', payment_method FROM transactions
  UNION ALL SELECT 'payment_status', payment_status FROM transactions
)
SELECT field, raw_value, trim(raw_value, ' ') AS cleaned_value,
       lower(trim(raw_value, ' ')) AS folded_value, count(*) AS rows
FROM v GROUP BY field, raw_value
"""


def quarantine_invalid_transactions(tx: DataFrame) -> DataFrame:
    """One row per offending payment row and broken rule, with the reason.

    Rules: negative_amount, negative_refund, refund_exceeds_amount (both
    present) and missing_amount. A row breaking two rules appears twice.
    Nothing is removed from the source.
    """
    amount, refund = F.col("amount"), F.col("refund_amount")
    reasons = F.array(
        F.when(amount < 0, F.lit("negative_amount")),
        F.when(refund < 0, F.lit("negative_refund")),
        F.when(refund > amount, F.lit("refund_exceeds_amount")),
        F.when(amount.isNull(), F.lit("missing_amount")),
    )
    return (
        tx.withColumn("reason", F.explode(F.filter(reasons, lambda r: r.isNotNull())))
        .select(
            "reason", "transaction_id", "order_id", "customer_id", "transaction_date",
            "payment_status", "amount", "refund_amount",
        )
    )


QUARANTINE_INVALID_TRANSACTIONS_SQL = """
SELECT reason, transaction_id, order_id, customer_id, transaction_date, payment_status,
       amount, refund_amount
FROM (
  SELECT 'negative_amount' AS reason, * FROM transactions WHERE amount < 0
  UNION ALL SELECT 'negative_refund', * FROM transactions WHERE refund_amount < 0
  UNION ALL SELECT 'refund_exceeds_amount', * FROM transactions WHERE refund_amount > amount
  UNION ALL SELECT 'missing_amount', * FROM transactions WHERE amount IS NULL
)
"""


def duplicate_transaction_report(tx: DataFrame) -> DataFrame:
    """Payment ids stored more than once, how often, and whether the copies agree (NULL matching NULL).

    The ids are counted first, which moves one column only; whole rows are
    compared just for the few ids that repeat.
    """
    repeated = tx.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    rows = tx.join(repeated.select(F.col("transaction_id").alias("_id")), F.col("transaction_id").eqNullSafe(F.col("_id")), "left_semi")
    return (
        rows.groupBy(*TX_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("transaction_id").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
        .select("transaction_id", "copies", (F.col("_variants") == 1).alias("identical"))
    )


DUPLICATE_TRANSACTION_REPORT_SQL = """
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT (order_id, customer_id, store_id, transaction_date, channel, payment_method,
                       payment_status, amount, refund_amount)) = 1 AS identical
FROM transactions GROUP BY transaction_id HAVING count(*) > 1
"""

# (child table, child column, parent table, parent column), in report order.
RELATIONSHIPS = [
    ("transactions", "customer_id", "customers", "customer_id"),
    ("transactions", "store_id", "stores", "store_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("shipments", "supplier_id", "suppliers", "supplier_id"),
    ("order_details", "order_id", "transactions", "order_id"),
]


def relationship_audit(tables: dict[str, DataFrame], relationships=RELATIONSHIPS) -> DataFrame:
    """NULL keys, orphan rows and repeated parent keys per declared relationship.

    Both sides are first reduced to one row per key value with its row count,
    so a hot key (the guest account, a best-selling product) is one row
    before the join.
    """
    reports = []
    for child, ckey, parent, pkey in relationships:
        child_keys = tables[child].groupBy(F.col(ckey).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parent_keys = (
            tables[parent].filter(F.col(pkey).isNotNull())
            .groupBy(F.col(pkey).alias("k")).agg(F.count(F.lit(1)).alias("copies"))
        )
        # A full join keeps parent keys no child uses, so the repeated parent
        # keys are counted by the same single aggregation.
        both = child_keys.join(parent_keys, "k", "full")
        report = both.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.coalesce(
                F.sum(F.when(F.col("k").isNotNull() & F.col("copies").isNull(), F.col("n"))), F.lit(0)
            ).alias("orphan_rows"),
            F.count_if(F.col("copies") > 1).alias("duplicate_parent_keys"),
        )
        reports.append(
            report.select(
                F.lit(f"{child}.{ckey}->{parent}.{pkey}").alias("relationship"),
                F.col("child_rows").cast("long"),
                F.col("null_keys").cast("long"),
                F.col("orphan_rows").cast("long"),
                F.col("duplicate_parent_keys").cast("long"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _relationship_sql(child, ckey, parent, pkey):
    return f"""
SELECT '{child}.{ckey}->{parent}.{pkey}' AS relationship,
       (SELECT count(*) FROM {child}) AS child_rows,
       (SELECT count(*) FROM {child} WHERE {ckey} IS NULL) AS null_keys,
       (SELECT count(*) FROM {child} c WHERE c.{ckey} IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{ckey})) AS orphan_rows,
       (SELECT count(*) FROM (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL
          GROUP BY {pkey} HAVING count(*) > 1)) AS duplicate_parent_keys"""


RELATIONSHIP_AUDIT_SQL = "\nUNION ALL".join(_relationship_sql(*r) for r in RELATIONSHIPS)


def refund_status_consistency(tx: DataFrame) -> DataFrame:
    """Refunds per payment status, to find statuses that contradict the refund amount.

    All rows; the status is compared trimmed and lower-cased (NULL is one
    group). rows; refund_rows: refund above zero; full_refund_rows: refund
    above zero and equal to the amount; refund_total: sum of refunds (NULLs
    skipped). A 'completed' payment with refunds or a 'refunded' one with
    none points at a feed or cleaning problem.
    """
    refund, amount = F.col("refund_amount"), F.col("amount")
    return (
        tx.groupBy(folded("payment_status").alias("status"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(refund > 0).alias("refund_rows"),
            F.count_if((refund > 0) & (refund == amount)).alias("full_refund_rows"),
            F.sum(refund).cast("decimal(28,2)").alias("refund_total"),
        )
        .orderBy(F.col("status").asc_nulls_first())
    )


REFUND_STATUS_CONSISTENCY_SQL = """
SELECT lower(trim(payment_status, ' ')) AS status, count(*) AS rows,
       count(*) FILTER (WHERE refund_amount > 0) AS refund_rows,
       count(*) FILTER (WHERE refund_amount > 0 AND refund_amount = amount) AS full_refund_rows,
       CAST(sum(refund_amount) AS DECIMAL(28,2)) AS refund_total
FROM transactions GROUP BY 1
"""


def late_arrival_profile(tx: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per payment month: payments that reached head office on a later day than they were made.

    payments (copies count once, undated ones are left out), late_payments,
    late_amount, avg_days_late and max_days_late (calendar days), and
    restating_payments: those that arrived after their month had ended, so
    that a month report closed then has to be restated. Payments without a
    receipt are not counted as late.
    """
    payments = tx.filter(F.col("transaction_date").isNotNull()).select("transaction_id", "transaction_date", "amount").distinct()
    days = days_between(F.col("transaction_date").cast("date"), F.col("received_at").cast("date"))
    known = payments.join(receipts, "transaction_id", "left").withColumn("days", F.when(days > 0, days))
    restating = month_start("received_at") > month_start("transaction_date")
    return (
        known.groupBy(month_start("transaction_date").alias("_month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count("days").alias("late_payments"),
            money_sum(F.when(F.col("days").isNotNull(), F.col("amount"))).alias("late_amount"),
            F.sum("days").alias("_days"),
            F.max("days").alias("max_days_late"),
            F.count_if(restating).alias("restating_payments"),
        )
        .select(
            month_label("_month").alias("payment_month"), "payments", "late_payments", "late_amount",
            ratio("_days", "late_payments").alias("avg_days_late"), "max_days_late", "restating_payments",
        )
        .orderBy("payment_month")
    )


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH p AS (SELECT DISTINCT transaction_id, transaction_date, amount FROM transactions WHERE transaction_date IS NOT NULL),
l AS (SELECT p.*, r.received_at, CAST(date_diff('day', CAST(transaction_date AS DATE), CAST(received_at AS DATE)) AS INTEGER) AS days
      FROM p LEFT JOIN payment_receipts r ON r.transaction_id = p.transaction_id)
SELECT {S.month('transaction_date')} AS payment_month, count(*) AS payments,
       count(*) FILTER (WHERE days > 0) AS late_payments, {S.money('sum(amount) FILTER (WHERE days > 0)')} AS late_amount,
       {S.ratio('sum(days) FILTER (WHERE days > 0)', 'count(*) FILTER (WHERE days > 0)')} AS avg_days_late,
       max(days) FILTER (WHERE days > 0) AS max_days_late,
       count(*) FILTER (WHERE date_trunc('month', received_at) > date_trunc('month', transaction_date)) AS restating_payments
FROM l GROUP BY 1
"""
