"""Stock room reports over received lots and what happened to them.

A lot starts with the units received. Issues, waste and returns take units
out; a stock count replaces the balance by the units found. Movement types
are compared trimmed and ignoring case; other types and unknown units change
nothing. The feed repeats some movements: rows sharing an id count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import sql_text as S
from tillroll.functions.measures import MONEY_SUM, date_literal, folded, money_sum, ratio
from tillroll.operators.demand import sold_orders

OUTGOING = ("issue", "waste", "return")


def _movements(movements: DataFrame) -> DataFrame:
    """Each movement once, its type folded."""
    once = movements.dropDuplicates(["movement_id"])
    return once.withColumn("kind", folded("movement_type")).filter(F.col("units").isNotNull())


def _balances(movements: DataFrame, as_of) -> DataFrame:
    """Per movement before ``as_of``: units ``taken`` from the lot so far, and the last count's ``anchor``.

    The anchor is the units counted plus those taken before, so the balance
    is always the anchor (without a count, the units received) minus taken.
    ``anchor_before`` leaves the movement itself out.
    """
    moves = _movements(movements).filter(F.col("moved_at") < date_literal(as_of).cast("timestamp_ntz"))
    moves = moves.filter(F.col("kind").isin(*OUTGOING, "count"))
    order = Window.partitionBy("lot_id").orderBy("moved_at", "movement_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    taken = F.sum(F.when(F.col("kind") != "count", F.col("units")).otherwise(0)).over(so_far)
    moves = moves.withColumn("taken", taken)
    found = F.when(F.col("kind") == "count", F.col("units") + F.col("taken"))
    return moves.withColumn("_found", found).withColumns(
        {"anchor": F.last("_found", True).over(so_far), "anchor_before": F.last("_found", True).over(before)}
    )


def stock_on_hand(lots: DataFrame, movements: DataFrame, as_of) -> DataFrame:
    """Units, expired units and value per store and product at the start of ``as_of``; lots at zero are left out."""
    last = _balances(movements, as_of).groupBy("lot_id").agg(
        F.max_by(F.struct("anchor", "taken"), F.struct("moved_at", "movement_id")).alias("_last")
    )
    balance = F.coalesce("_last.anchor", "units_received") - F.coalesce("_last.taken", F.lit(0))
    held = (
        lots.filter(F.col("received_date") < date_literal(as_of))
        .join(last, "lot_id", "left")
        .withColumn("balance", balance)
        .filter(F.col("balance") != 0)
    )
    expired = F.when(F.col("best_before") < date_literal(as_of), F.col("balance")).otherwise(0)
    return held.groupBy("store_id", "product_id").agg(
        F.sum("balance").cast("long").alias("units_on_hand"),
        F.sum(expired).cast("long").alias("expired_units"),
        money_sum(F.col("balance") * F.col("unit_cost")).alias("stock_value"),
    )


_MOVES = """
m AS (SELECT DISTINCT ON (movement_id) *, lower(trim(movement_type, ' ')) AS kind FROM stock_movements),
e AS (SELECT m.*, l.store_id, l.unit_cost, l.units_received,
             count(*) FILTER (WHERE kind = 'count') OVER (PARTITION BY m.lot_id ORDER BY moved_at, movement_id) AS era
      FROM m JOIN stock_lots l ON l.lot_id = m.lot_id
      WHERE moved_at < TIMESTAMP '2027-01-01' AND l.received_date < DATE '2027-01-01' AND units IS NOT NULL
        AND kind IN ('issue', 'waste', 'return', 'count')),
b AS (SELECT lot_id, era, any_value(store_id) AS store_id, any_value(unit_cost) AS unit_cost,
             coalesce(max(units) FILTER (WHERE kind = 'count'), any_value(units_received))
             - coalesce(sum(units) FILTER (WHERE kind <> 'count'), 0) AS final,
             max(units) FILTER (WHERE kind = 'count') AS counted, any_value(units_received) AS received
      FROM e GROUP BY lot_id, era)
"""

STOCK_ON_HAND_SQL = f"""
WITH {_MOVES},
h AS (SELECT l.*, coalesce((SELECT max_by(final, era) FROM b WHERE b.lot_id = l.lot_id), l.units_received) AS balance
      FROM stock_lots l WHERE l.received_date < DATE '2027-01-01')
SELECT store_id, product_id, CAST(sum(balance) AS BIGINT) AS units_on_hand,
       CAST(coalesce(sum(balance) FILTER (WHERE best_before < DATE '2027-01-01'), 0) AS BIGINT) AS expired_units,
       {S.money('sum(balance * unit_cost)')} AS stock_value
FROM h WHERE balance <> 0 GROUP BY store_id, product_id
"""


def stock_count_variance(lots: DataFrame, movements: DataFrame, as_of) -> DataFrame:
    """Per store: stock counts against the balance that the movements before them lead to."""
    known = lots.filter(F.col("received_date") < date_literal(as_of))
    counts = (
        _balances(movements, as_of).filter(F.col("kind") == "count")
        .join(known.select("lot_id", "store_id", "units_received", "unit_cost"), "lot_id")
        .withColumn("expected", F.coalesce("anchor_before", "units_received") - F.col("taken"))
        .withColumn("variance", F.col("units") - F.col("expected"))
    )
    return counts.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("counts"),
        F.sum("expected").cast("long").alias("expected_units"),
        F.sum("units").cast("long").alias("counted_units"),
        F.sum("variance").cast("long").alias("variance_units"),
        money_sum(F.col("variance") * F.col("unit_cost")).alias("variance_value"),
        F.count_if(F.col("variance") != 0).alias("inexact_counts"),
    )


STOCK_COUNT_VARIANCE_SQL = f"""
WITH {_MOVES},
c AS (SELECT b.*, coalesce(p.final, b.received) AS expected
      FROM b LEFT JOIN b p ON p.lot_id = b.lot_id AND p.era = b.era - 1 WHERE b.counted IS NOT NULL)
SELECT store_id, count(*) AS counts, CAST(sum(expected) AS BIGINT) AS expected_units,
       CAST(sum(counted) AS BIGINT) AS counted_units, CAST(sum(counted - expected) AS BIGINT) AS variance_units,
       {S.money('sum((counted - expected) * unit_cost)')} AS variance_value,
       count(*) FILTER (WHERE counted <> expected) AS inexact_counts
FROM c GROUP BY store_id
"""


def product_waste(products: DataFrame, lots: DataFrame, movements: DataFrame) -> DataFrame:
    """Per product with lots: units received, thrown away and sent back, and the cost of the waste."""
    gone = _movements(movements).groupBy("lot_id").agg(
        F.sum(F.when(F.col("kind") == "waste", F.col("units"))).alias("_wasted"),
        F.sum(F.when(F.col("kind") == "return", F.col("units"))).alias("_returned"),
    )
    per = lots.join(gone, "lot_id", "left").groupBy("product_id").agg(
        F.sum("units_received").cast("long").alias("units_received"),
        F.coalesce(F.sum("_wasted"), F.lit(0)).cast("long").alias("wasted_units"),
        F.coalesce(F.sum("_returned"), F.lit(0)).cast("long").alias("returned_units"),
        F.coalesce(F.sum(F.col("_wasted") * F.col("unit_cost")), F.lit(0)).cast(MONEY_SUM).alias("waste_cost"),
    )
    return per.join(products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "units_received", "wasted_units", "returned_units",
        ratio("wasted_units", "units_received", factor=100).cast(MONEY_SUM).alias("waste_pct"), "waste_cost",
    )


PRODUCT_WASTE_SQL = f"""
WITH m AS (SELECT DISTINCT ON (movement_id) lot_id, units, lower(trim(movement_type, ' ')) AS kind FROM stock_movements),
w AS (SELECT l.product_id, sum(units) FILTER (WHERE kind = 'waste') AS wasted,
             sum(units) FILTER (WHERE kind = 'return') AS returned,
             sum(units * unit_cost) FILTER (WHERE kind = 'waste') AS cost
      FROM m JOIN stock_lots l ON l.lot_id = m.lot_id GROUP BY l.product_id),
r AS (SELECT product_id, sum(units_received) AS received FROM stock_lots GROUP BY product_id)
SELECT p.product_id, p.product_name, CAST(received AS BIGINT) AS units_received,
       CAST(coalesce(wasted, 0) AS BIGINT) AS wasted_units, CAST(coalesce(returned, 0) AS BIGINT) AS returned_units,
       {S.ratio('coalesce(wasted, 0)', 'received', 100)} AS waste_pct, {S.money('coalesce(cost, 0)')} AS waste_cost
FROM r JOIN products p ON p.product_id = r.product_id LEFT JOIN w ON w.product_id = r.product_id
"""


def stock_cover(products: DataFrame, lots: DataFrame, movements: DataFrame, lines: DataFrame, tx: DataFrame, as_of, window: int = 28) -> DataFrame:
    """Per product: usable units in all stock rooms, units sold in the last ``window`` days, and how long the stock lasts.

    Lots past their date at ``as_of`` are not usable. An order is sold on the
    day of its earliest eligible payment. Every product of the catalog has a
    row; without sales the cover is NULL.
    """
    start = F.date_sub(date_literal(as_of), window)
    held = stock_on_hand(lots, movements, as_of).groupBy("product_id").agg(
        F.sum(F.col("units_on_hand") - F.col("expired_units")).alias("_usable")
    )
    day = F.col("sold_at").cast("date")
    recent = sold_orders(tx).filter((day >= start) & (day < date_literal(as_of)))
    sold = lines.join(recent, "order_id").groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    rows = products.select("product_id", "product_name").join(held, "product_id", "left").join(sold, "product_id", "left")
    return rows.select(
        "product_id", "product_name",
        F.coalesce("_usable", F.lit(0)).cast("long").alias("usable_units"),
        F.coalesce("_sold", F.lit(0)).cast("long").alias("units_sold"),
    ).withColumn(
        "days_of_cover", F.when(F.col("units_sold") > 0, ratio("usable_units", "units_sold", factor=window)).cast(MONEY_SUM)
    )


STOCK_COVER_SQL = f"""
WITH {_MOVES},
h AS (SELECT l.product_id, sum(coalesce((SELECT max_by(final, era) FROM b WHERE b.lot_id = l.lot_id), l.units_received)) AS usable
      FROM stock_lots l WHERE l.received_date < DATE '2027-01-01' AND coalesce(l.best_before >= DATE '2027-01-01', true)
      GROUP BY l.product_id),
o AS (SELECT order_id FROM ({S.ELIGIBLE_TX}) GROUP BY order_id
      HAVING CAST(min(transaction_date) AS DATE) BETWEEN DATE '2026-12-04' AND DATE '2026-12-31'),
s AS (SELECT product_id, sum(quantity) AS sold FROM order_details WHERE order_id IN (SELECT order_id FROM o) GROUP BY product_id)
SELECT p.product_id, p.product_name, CAST(coalesce(usable, 0) AS BIGINT) AS usable_units,
       CAST(coalesce(sold, 0) AS BIGINT) AS units_sold,
       CASE WHEN sold > 0 THEN {S.ratio('coalesce(usable, 0)', 'sold', 28)} END AS days_of_cover
FROM products p LEFT JOIN h ON h.product_id = p.product_id LEFT JOIN s ON s.product_id = p.product_id
"""
