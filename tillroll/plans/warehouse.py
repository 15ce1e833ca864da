"""A database with all source tables and the customer segments, for SQL users and the dashboard."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import sql_text as S
from tillroll.operators.quality import clean_transactions
from tillroll.operators.rfm import RFM_CUSTOMERS_SQL, rfm_customers
from tillroll.sources.tables import load_tables, publish_view, save_tables

TABLES = ["transactions", "order_details", "customers", "products", "stores", "suppliers", "shipments"]
SEGMENTS_VIEW = "vw_rfm_customers"


def publish_warehouse(spark: SparkSession, data_dir: str, database: str = "tillroll", as_of=dt.date(2027, 1, 1)) -> DataFrame:
    """Store the source tables in ``database``, payments cleaned, with a view of the scored customers.

    Returns each object's name, type and number of rows, read back by name.
    Any session of a cluster that shares its catalog sees the objects; with
    Spark's built-in catalog these are the sessions of one application.
    """
    tables = load_tables(spark, data_dir, TABLES)
    save_tables(spark, tables | {"transactions": clean_transactions(tables["transactions"])}, database)
    publish_view(rfm_customers(spark.table(f"`{database}`.transactions"), as_of), SEGMENTS_VIEW, database)
    kinds = {name: "table" for name in TABLES} | {SEGMENTS_VIEW: "view"}
    counts = [
        spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"), "row_count")
        for name, kind in kinds.items()
    ]
    return reduce(DataFrame.union, counts)


# DuckDB statement of the report: each object's rows, counted in the sources.
PUBLISH_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS object_name, '{kind}' AS object_type, count(*) AS row_count FROM ({sql})"
    for name, kind, sql in [
        ("transactions", "table", S.CLEAN_TX),
        *[(name, "table", f"FROM {name}") for name in TABLES[1:]],
        (SEGMENTS_VIEW, "view", RFM_CUSTOMERS_SQL),
    ]
)
