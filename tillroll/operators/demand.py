"""What sells when: units per product and month, and a forecast of the months ahead.

An order is sold at its earliest dated, eligible payment. Lines are summed per
product and month first; everything after that works on a table of the
catalog's size.

The forecast takes last year's units of the same month, but a single product's
month is noisy. So its seasonal share of the year is drawn towards that of all
products, the more so the less the product sells. How strongly is decided by
forecasting the same months of last year and comparing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import date_literal, is_eligible, month_label

#: Units of an average product that may be added to each product's year; the best of them is chosen.
WEIGHTS = (100.0, 300.0, 1000.0, 3000.0, 10000.0)


def sold_orders(tx: DataFrame) -> DataFrame:
    """order_id and sold_at, the time of the earliest eligible payment; orders without one are left out."""
    paid = is_eligible("payment_status") & F.col("order_id").isNotNull() & F.col("transaction_date").isNotNull()
    return tx.filter(paid).groupBy("order_id").agg(F.min("transaction_date").alias("sold_at"))


def monthly_units(products: DataFrame, lines: DataFrame, tx: DataFrame) -> DataFrame:
    """Units per catalogued product and month (its first day) of sale."""
    return (
        lines.select("order_id", "product_id", "quantity")
        .join(sold_orders(tx), "order_id")
        .groupBy("product_id", F.trunc("sold_at", "month").alias("month"))
        .agg(F.sum("quantity").cast("long").alias("units"))
        .join(products.select("product_id").distinct(), "product_id")
    )


def seasonal_forecast(units: DataFrame, cutoff: dt.date, months: int, weights) -> DataFrame:
    """Forecast units of the ``months`` from ``cutoff`` on, for each weight: product_id, month, weight, forecast.

    Uses only months before ``cutoff``. With ``last`` for last year's month, and
    ``year`` for the twelve months that end with last year's forecast months,
    a product's share of its year is (last + weight * all last / all years) /
    (year + weight). It is applied to the product's latest twelve months; then
    the month is scaled to last year's total times the growth of the latest
    three months.
    """
    start = date_literal(cutoff)

    def total(first: int, count: int):
        """Units of ``count`` months, the first of them ``first`` months from the cutoff."""
        inside = (F.col("month") >= F.add_months(start, first)) & (F.col("month") < F.add_months(start, first + count))
        return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0)).cast("double")

    ahead = F.array(*[F.struct(F.lit(i).alias("ahead"), total(i - 12, 1).alias("last")) for i in range(months)])
    per = units.filter(F.col("month") < start).groupBy("product_id").agg(
        total(-12, 12).alias("level"), total(months - 24, 12).alias("year"),
        total(-3, 3).alias("now"), total(-15, 3).alias("then"), ahead.alias("ahead"),
    )
    rows = per.select("product_id", "level", "year", "now", "then", F.explode("ahead").alias("m")).select(
        "product_id", "level", "year", "now", "then", F.col("m.ahead").alias("_ahead"), F.col("m.last").alias("last"),
        F.explode(F.array(*map(F.lit, weights))).alias("weight"),
    )
    everyone = Window.partitionBy("weight", "_ahead")  # as many rows as the catalog
    season = F.try_divide(F.sum("last").over(everyone), F.sum("year").over(everyone))
    growth = F.coalesce(F.try_divide(F.sum("now").over(everyone), F.sum("then").over(everyone)), F.lit(1.0))
    rows = rows.withColumn("raw", F.greatest(F.lit(0.0), F.try_divide(F.col("last") + F.col("weight") * season, F.col("year") + F.col("weight")) * F.col("level")))
    scale = F.try_divide(F.sum("last").over(everyone) * growth, F.sum("raw").over(everyone))
    return rows.select(
        "product_id", F.add_months(start, F.col("_ahead")).alias("month"), "weight",
        F.greatest(F.lit(0.0), F.coalesce(F.col("raw") * scale, F.lit(0.0))).alias("forecast"),
    )


def best_weight(units: DataFrame, cutoff: dt.date, months: int, weights=WEIGHTS) -> float:
    """The weight that would have forecast last year's months best; the first one without any data."""
    past = cutoff.replace(year=cutoff.year - 1)
    tried = seasonal_forecast(units, past, months, weights).join(units, ["product_id", "month"], "left")
    miss = F.sum(F.abs(F.col("forecast") - F.coalesce("units", F.lit(0))))
    best = tried.groupBy("weight").agg(miss.alias("miss")).orderBy("miss", "weight").first()
    return best.weight if best else weights[0]


def demand_forecast(products: DataFrame, units: DataFrame, cutoff: dt.date, months: int = 3) -> DataFrame:
    """Per catalogued product and month from ``cutoff`` on: forecast and actual units.

    ``units`` comes from ``monthly_units`` and should be stored, as it is read
    several times. Only months before ``cutoff`` enter the forecast; products
    that did not sell in the year before it get 0.
    """
    forecast = seasonal_forecast(units, cutoff, months, [best_weight(units, cutoff, months)])
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(date_literal(cutoff), i)))
    rows = products.select("product_id").distinct().select("product_id", ahead.alias("month"))
    return rows.join(forecast, ["product_id", "month"], "left").join(units, ["product_id", "month"], "left").select(
        "product_id", month_label("month").alias("sales_month"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast_units"), F.coalesce("units", F.lit(0)).cast("long").alias("actual_units"),
    )


def forecast_errors(forecast: DataFrame, units: DataFrame) -> DataFrame:
    """Sum of absolute errors of the forecast, and of taking last year's figures instead."""
    last = units.select("product_id", month_label(F.add_months("month", 12)).alias("sales_month"), F.col("units").alias("last"))
    return forecast.join(last, ["product_id", "sales_month"], "left").agg(
        F.sum("actual_units").alias("actual_units"),
        F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias("forecast_error"),
        F.sum(F.abs(F.coalesce("last", F.lit(0)) - F.col("actual_units"))).cast("double").alias("last_year_error"),
    )
