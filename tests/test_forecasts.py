"""Forecasts and churn scores beat the simple rule they are compared with, and never see the future."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import churn, demand
from tillroll.sources.tables import read_table

CUTOFF, END = dt.date(2026, 10, 1), dt.date(2027, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    names = ("products", "order_details", "transactions")
    return {size: [read_table(spark, os.path.join(data_root, size), name) for name in names] for size in ("sf0.01", "sf0.1")}


def forecast(products, lines, tx):
    units = demand.monthly_units(products, lines, tx).checkpoint()
    return demand.demand_forecast(products, units, CUTOFF), units


def test_forecast_beats_last_years_figures(tables):
    got, units = forecast(*tables["sf0.1"])
    error = demand.forecast_errors(got, units).first()
    assert error.forecast_error < 0.9 * error.last_year_error
    assert got.count() == 3 * 180
    assert got.filter("forecast_units IS NULL OR forecast_units < 0").count() == 0


def test_later_payments_change_no_forecast(tables):
    products, lines, tx = tables["sf0.01"]
    known = tx.filter(F.col("transaction_date") < F.lit(CUTOFF).cast("timestamp_ntz"))
    full, short = (
        {(r.product_id, r.sales_month): r.forecast_units for r in forecast(products, lines, rows)[0].collect()} for rows in (tx, known)
    )
    assert full == pytest.approx(short)
    assert len(full) == 3 * 180


def test_forecast_without_history(spark, tables):
    products, lines, tx = tables["sf0.01"]
    got, units = forecast(products, lines, tx.limit(0))
    assert {tuple(r)[2:] for r in got.collect()} == {(0.0, 0)}
    assert tuple(demand.forecast_errors(got, units).first()) == (0, 0.0, 0.0)


def test_a_growing_product_is_scaled_to_the_months_before(spark):
    """Two products with the same season, 10 units a month and 30 in December; the second year is twice the first."""
    months = [(p, dt.date(y, m, 1), (30 if m == 12 else 10) * (y - 2023)) for p in (1, 2) for y in (2024, 2025) for m in range(1, 13)]
    units = spark.createDataFrame([r for r in months if r[1] < dt.date(2025, 10, 1)], "product_id long, month date, units long")
    products = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    got = {(r.product_id, r.sales_month): r.forecast_units for r in demand.demand_forecast(products, units, dt.date(2025, 10, 1)).collect()}
    assert got[1, "2025-11"] == pytest.approx(20) and got[2, "2025-12"] == pytest.approx(60)
    assert got[3, "2025-12"] == 0


def test_churn_scores_rank_as_well_as_recency(tables):
    tx = tables["sf0.1"][2]
    scored = churn.churn_prediction(tx, CUTOFF, END)
    quality = churn.churn_quality(scored).first()
    assert quality.score_auc > quality.days_away_auc - 0.01
    assert quality.score_auc > 0.85
    buyers = tx.filter(F.col("customer_id").isNotNull() & (F.col("transaction_date") < "2026-10-01"))
    assert scored.count() <= buyers.select("customer_id").distinct().count()
    assert scored.filter("churn_score IS NULL OR churn_score < 0 OR churn_score > 1").count() == 0


def test_later_payments_change_no_churn_score(tables):
    tx = tables["sf0.01"][2]
    known = tx.filter(F.col("transaction_date") < F.lit(CUTOFF).cast("timestamp_ntz"))
    full, short = ({r.customer_id: r.churn_score for r in churn.churn_prediction(rows, CUTOFF, END).collect()} for rows in (tx, known))
    assert full == pytest.approx(short)


def test_churn_without_anything_to_learn_from(golden):
    got = churn.churn_prediction(golden["tx"].filter("customer_id = 3"), dt.date(2026, 10, 4), dt.date(2026, 12, 31)).collect()
    assert [(r.customer_id, r.returned) for r in got] == [(3, False)]
    assert 0 < got[0].churn_score < 1
