"""Every query with a DuckDB statement gives the same rows as that statement.

Jobs run on the sf0.01 tables and on the small odd-rows tables (NULLs,
repeated rows and repeated keys). Rows are compared as multisets, decimals
as exact values.
"""

import decimal
import os

import duckdb
import pytest

from tillroll.operators import (
    baskets, cohorts, customers, logistics, products, quality, revenue, rfm, sales, stock, stores,
)
from tillroll.plans import dashboard, ingest, jobs, warehouse
from tillroll.streaming import ingest as stream_ingest
from tillroll.streaming import monitor

TABLES = ["transactions", "order_details", "customers", "products", "stores", "suppliers", "shipments",
          "payment_receipts", "shipment_terms", "stock_lots", "stock_movements"]
MODULES = [baskets, sales, warehouse, quality, revenue, rfm, customers, cohorts, products, stores, stock, logistics, ingest, dashboard,
           stream_ingest, monitor]


def _check_statements():
    found = {}
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(jobs, name):
                    found[name] = getattr(mod, attr)
    return found


CHECKS = _check_statements()
# The write pipelines are slower; they run on the odd-rows tables only.
PIPELINES = {"ingest_transactions", "ingest_customers", "upsert_transactions", "current_shipments",
             "stream_ingest_transactions", "revenue_monitor", "publish_dashboard_tables", "publish_warehouse"}


def _norm(v):
    return str(v) if isinstance(v, decimal.Decimal) else v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for sub in ("sf0.01", "odd"):
        con = duckdb.connect()
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_root, sub, t + '.parquet')}'")
        cons[sub] = con
    return cons


def test_every_job_with_sql_is_checked():
    assert len(CHECKS) >= 60


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_query_matches_duckdb(spark, duck, data_root, name, sub):
    if name in PIPELINES and sub != "odd":
        pytest.skip("pipelines run on the odd-rows tables")
    data = os.path.join(data_root, sub)
    got = _bag(getattr(jobs, name)(spark, data).collect())
    want = _bag(duck[sub].sql(CHECKS[name]).fetchall())
    if got != want:
        extra = [r for r in got if r not in want][:3]
        missing = [r for r in want if r not in got][:3]
        pytest.fail(f"{name}: {len(got)} vs {len(want)} rows; extra {extra}; missing {missing}")
