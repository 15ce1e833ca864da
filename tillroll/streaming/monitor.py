"""Live revenue monitor: running revenue measures per month and channel.

A streaming aggregation over eligible payments keeps one state row per
(month, channel) in the checkpoint; there is no watermark, so late rows
update their own month and nothing is dropped. The state is bounded by the
number of months and channels, not by the number of payments. After each
micro-batch the complete result is written as a new version folder
``<out>/batch=<id>`` and then recorded in ``<out>/commits``; a retried batch
rewrites its own folder, so the output is idempotent. ``latest_result``
reads the newest recorded version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import sql_text as S
from tillroll.functions.measures import difference, is_eligible, money_sum, month_label, month_start
from tillroll.operators.quality import clean_transactions
from tillroll.sources.schemas import TRANSACTIONS
from tillroll.streaming.runs import run_with_restart


def running_totals(tx: DataFrame) -> DataFrame:
    """Revenue state per (month, channel) over a payment stream or table.

    Works unchanged on ``spark.readStream`` input (the monitor) and on a
    batch table (its batch equivalent).
    """
    return (
        clean_transactions(tx)
        .filter(is_eligible("payment_status"))
        .groupBy(month_start("transaction_date").alias("_month"), "channel")
        .agg(
            F.count("transaction_id").alias("total_transactions"),
            money_sum("amount").alias("gross_revenue"),
            money_sum("refund_amount").alias("total_refunds"),
        )
    )


def present(totals: DataFrame) -> DataFrame:
    """The result table: month label, channel, counts, sums and net revenue."""
    return totals.select(
        month_label("_month").alias("sales_month"),
        "channel",
        "total_transactions",
        "gross_revenue",
        "total_refunds",
        difference("gross_revenue", "total_refunds").alias("net_revenue"),
    )


def start_monitor(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the monitor stream; returns the StreamingQuery."""
    reader = spark.readStream.schema(TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = running_totals(reader.parquet(source))

    def write_version(batch: DataFrame, batch_id: int) -> None:
        # repartition, not coalesce: one task would otherwise hold all partitions of the state.
        present(batch).repartition(1).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))
        batch.sparkSession.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(
            os.path.join(out, "commits", f"batch={batch_id}")
        )

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_version)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_result(spark: SparkSession, out: str) -> DataFrame:
    """The result table written after the most recent micro-batch."""
    latest = spark.read.schema("batch_id long").parquet(os.path.join(out, "commits")).agg(
        F.max("batch_id")
    ).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no monitor output under {out}")
    return spark.read.parquet(os.path.join(out, f"batch={latest}"))


def revenue_monitor(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the monitor over everything available now and return the result table."""
    start_monitor(spark, source, out, checkpoint, max_files_per_trigger).awaitTermination()
    return latest_result(spark, out)


def restarted_revenue_monitor(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """The same, but the stream is stopped after its first micro-batch and restarted from its checkpoint."""
    run_with_restart(lambda files: start_monitor(spark, source, out, checkpoint, files))
    return latest_result(spark, out)


# DuckDB statement of the monitor's result once it has caught up.
REVENUE_MONITOR_SQL = f"""
SELECT {S.month('transaction_date')} AS sales_month, channel,
       count(transaction_id) AS total_transactions,
       {S.money('sum(amount)')} AS gross_revenue,
       {S.money('sum(refund_amount)')} AS total_refunds,
       {S.money('sum(amount) - sum(refund_amount)')} AS net_revenue
FROM ({S.ELIGIBLE_TX}) GROUP BY 1, 2
"""
