"""Ingest and merge pipelines for the raw exports.

* ``ingest_transactions`` reads the raw payment files with the declared
  schema, records the audit counts while writing (one pass, through
  ``DataFrame.observe``), trims the labels and writes the cleaned table to a
  new folder.
* ``ingest_customers`` writes a customer dimension with one row per id and
  reports how many ids were repeated.
* ``upsert_transactions`` and ``current_shipments`` merge feed batches into
  a current-state table keyed by payment id or shipment id.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import sql_text as S
from tillroll.operators.customers import DEDUPED_CUSTOMERS, dedupe_customers
from tillroll.operators.quality import clean_transactions
from tillroll.sources.merge import merge_batch, read_current
from tillroll.sources.schemas import TRANSACTIONS
from tillroll.sources.tables import read_table


def ingest_transactions(spark: SparkSession, raw_dir: str, out_dir: str) -> tuple[DataFrame, dict]:
    """Clean the raw payments into ``out_dir``/transactions; return it and the audit counts.

    The audit (all rows, negative amount or refund, refund above amount) is
    gathered by the same job that writes the table. It is also written as a
    one-row table ``out_dir``/audit so each run keeps its record.
    """
    raw = read_table(spark, raw_dir, "transactions")
    audit = Observation("transactions_audit")
    observed = raw.observe(
        audit,
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if((F.col("amount") < 0) | (F.col("refund_amount") < 0)).alias("invalid_amounts"),
        F.count_if(F.col("refund_amount") > F.col("amount")).alias("invalid_refunds"),
    )
    target = os.path.join(out_dir, "transactions")
    if os.path.abspath(target).startswith(os.path.abspath(raw_dir) + os.sep):
        raise ValueError("the cleaned table must not be written inside the raw folder")
    clean_transactions(observed).write.mode("errorifexists").parquet(target)
    counts = dict(audit.get)
    spark.createDataFrame(
        [(counts["total_rows"], counts["invalid_amounts"], counts["invalid_refunds"])],
        "total_rows long, invalid_amounts long, invalid_refunds long",
    ).coalesce(1).write.mode("errorifexists").parquet(os.path.join(out_dir, "audit"))
    return spark.read.schema(TRANSACTIONS).parquet(target), counts


def ingest_customers(spark: SparkSession, raw_dir: str, out_dir: str) -> tuple[DataFrame, int]:
    """Write the customer dimension (one row per id) to ``out_dir``/customers.

    Returns the written table and the number of customer ids stored more
    than once in the export, counted by the same job that writes.
    """
    raw = read_table(spark, raw_dir, "customers")
    repeated = Observation("repeated_customer_ids")
    dim = dedupe_customers(raw, F.count(F.lit(1)).alias("_rows")).observe(repeated, F.count_if(F.col("_rows") > 1).alias("n"))
    target = os.path.join(out_dir, "customers")
    dim.drop("_rows").write.mode("errorifexists").parquet(target)
    count = int(repeated.get["n"])
    report = spark.createDataFrame([(count,)], "repeated_customer_ids long")
    report.write.mode("errorifexists").parquet(os.path.join(out_dir, "customers_audit"))
    return spark.read.parquet(target), count


def upsert_transactions(spark: SparkSession, database: str, name: str, batches: Iterable[DataFrame]) -> DataFrame:
    """Merge batches of raw payments into a catalog table with one row per payment id; labels are trimmed."""
    for batch in batches:
        merge_batch(spark, database, name, clean_transactions(batch), "transaction_id")
    return read_current(spark, database, name)


def current_shipments(spark: SparkSession, database: str, name: str, batches: Iterable[DataFrame]) -> DataFrame:
    """Merge batches of the shipment feed into a catalog table with one row per shipment id."""
    for batch in batches:
        merge_batch(spark, database, name, batch, "shipment_id")
    return read_current(spark, database, name)


def yearly_batches(df: DataFrame, date_col: str) -> Iterator[DataFrame]:
    """Split a feed into batches by calendar year of ``date_col`` (NULL dates last); every row is in one of them."""
    day = F.col(date_col)
    for (year,) in df.select(F.year(day).alias("year")).distinct().orderBy(F.col("year").asc_nulls_last()).collect():
        if year is None:
            yield df.filter(day.isNull())
        else:
            start, end = (F.lit(f"{of}-01-01").cast(df.schema[date_col].dataType) for of in (year, year + 1))
            yield df.filter((day >= start) & (day < end))


# DuckDB statements of what each pipeline leaves in its output table.

INGEST_TRANSACTIONS_SQL = S.CLEAN_TX

INGEST_CUSTOMERS_SQL = f"""
SELECT customer_id, first_name, last_name, email, city, province FROM ({DEDUPED_CUSTOMERS})
"""

UPSERT_TRANSACTIONS_SQL = f"""
SELECT * FROM ({S.CLEAN_TX}) QUALIFY row_number() OVER (
  PARTITION BY transaction_id ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST,
  store_id NULLS FIRST, transaction_date NULLS FIRST, channel NULLS FIRST,
  payment_method NULLS FIRST, payment_status NULLS FIRST, amount NULLS FIRST,
  refund_amount NULLS FIRST) = 1
"""

CURRENT_SHIPMENTS_SQL = """
SELECT * FROM shipments QUALIFY row_number() OVER (
  PARTITION BY shipment_id ORDER BY order_id NULLS FIRST, supplier_id NULLS FIRST,
  ship_date NULLS FIRST, delivery_date NULLS FIRST, delivery_status NULLS FIRST) = 1
"""
