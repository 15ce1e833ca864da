import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from tillroll.sources.schemas import CUSTOMERS, ORDER_DETAILS, PRODUCTS, STORES, TRANSACTIONS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf* test tables")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def ts(text):
    return dt.datetime.fromisoformat(text)


def money(text):
    return None if text is None else Decimal(text)


# A small hand-made payment table with worked answers: padded labels, a
# refunded split payment, a NULL refund, a NULL customer, a NULL store, a
# failed negative reversal, a cancelled over-refund and a NULL status.
GOLDEN_TX = [
    (1, 101, 1, 1, "2026-01-15 10:00", "In-Store", "Credit Card", "Completed", "100.00", "0.00"),
    (2, 102, 1, 1, "2026-03-10 12:00", " In-Store ", "Credit Card ", "Completed", "60.00", "0.00"),
    (3, 102, 1, 1, "2026-03-10 12:05", "In-Store", "Cash", "Refunded", "40.00", "40.00"),
    (4, 103, 1, 2, "2026-12-31 23:59", "Website", "Credit Card", "Completed", "200.00", "0.00"),
    (5, 104, 2, 2, "2026-01-31 23:59", "Website", "Credit Card", "Completed", "80.00", "0.00"),
    (6, 105, 2, 2, "2026-10-03 09:00", "Website", "Credit Card", "Completed", "70.00", "10.00"),
    (7, 106, 3, 1, "2026-10-02 18:00", "Mobile App", "Debit Card", "Completed", "90.00", None),
    (8, 107, 4, 1, "2026-03-01 00:00", "In-Store", "Cash", "Completed", "10.01", "0.00"),
    (9, 108, 5, None, "2026-02-01 00:00", "Third-Party Delivery", "Gift Card", "Completed", "0.00", "0.00"),
    (10, 109, None, 1, "2026-06-01 08:00", "In-Store", "Credit Card", "Completed", "20.00", "0.00"),
    (11, 110, 6, 1, "2026-05-05 08:00", "In-Store", "Cash", "Failed", "-5.00", "0.00"),
    (12, 111, 6, 2, "2026-05-06 08:00", "Website", "Credit Card", "cancelled ", "30.00", "35.00"),
    (13, 112, 4, 2, "2026-12-01 08:00", "Website", "Cash", None, "15.00", "-1.00"),
]

GOLDEN_LINES = [
    (1, 101, 1, 2, "100.00"), (2, 102, 1, 1, "50.00"), (3, 102, 2, 5, "50.00"),
    (4, 103, 3, 4, "200.00"), (5, 105, 2, 7, "70.00"), (6, 111, 2, 3, "30.00"),
]


@pytest.fixture(scope="session")
def golden(spark):
    tx = spark.createDataFrame(
        [(*r[:4], ts(r[4]), *r[5:8], money(r[8]), money(r[9])) for r in GOLDEN_TX], TRANSACTIONS
    )
    lines = spark.createDataFrame([(*r[:4], money(r[4])) for r in GOLDEN_LINES], ORDER_DETAILS)
    customers = spark.createDataFrame(
        [
            (1, "Ada", "Lane", "ada@example.com", "Halifax", "NS"),
            (2, "Bo", "Chen", "bo@example.com", "Ottawa", "ON"),
            (3, "Kim", None, "kim@example.com", "Regina", "SK"),
            (4, "Lu", "Roy", "lu@example.com", "Laval", "QC"),
            (5, "Max", "Diaz", "max@example.com", "Surrey", "BC"),
            (6, "Ned", "Fox", "ned@example.com", "Moncton", "NB"),
        ],
        CUSTOMERS,
    )
    products = spark.createDataFrame(
        [(1, "Oat Cookie", "Cookies"), (2, "Lemon Tart", "Tarts"), (3, "Party Cake", "Cakes"), (4, "Scone", "Scones")],
        PRODUCTS,
    )
    stores = spark.createDataFrame(
        [
            (1, "Store One", "Halifax", "NS", "Atlantic", dt.date(2020, 1, 1)),
            (2, "Store Two", "Ottawa", "ON", "Ontario", dt.date(2020, 1, 1)),
            (3, "Store Three", "Regina", "SK", "Prairies", dt.date(2026, 6, 1)),
        ],
        STORES,
    )
    return {"tx": tx, "lines": lines, "customers": customers, "products": products, "stores": stores}
