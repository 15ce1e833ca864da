"""Ranking helpers: top-k reports and exact equal-count tiles at scale.

``NTILE(k) OVER (ORDER BY ...)`` without a partition forces every row through
one task. ``exact_ntile`` gives the same tiles while the rows stay spread
out: a range-partitioned sort numbers rows inside each partition, a table
with one row per partition supplies each partition's starting offset and the
total row count, and the tile follows from the global row number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the partition index above bit 33 and the
# row's position inside its partition below it.
_POSITION_BITS = 33


def top_k(df: DataFrame, n: int | None, *order: Column) -> DataFrame:
    """The first ``n`` rows in ``order``; every row, sorted, when ``n`` is None.

    With a limit Spark plans ``TakeOrderedAndProject``: each partition keeps
    its own best ``n`` rows and only those reach the final merge.
    """
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def row_numbers(df: DataFrame, order: list[Column], out_col: str, total_col: str | None = None) -> DataFrame:
    """Add the 1-based position of every row in a total order.

    ``order`` must be a total order (end it with a unique key) so the result
    is deterministic. The sorted rows are checkpointed to the shared
    checkpoint folder, so the partition layout that the offsets describe is
    read back exactly, even if an executor is lost and tasks are retried.
    With ``total_col`` the row count of the whole frame is added as well.
    """
    pos = "__pos"
    sorted_rows = df.orderBy(*order).withColumn(pos, F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col(pos), _POSITION_BITS)
    counts = sorted_rows.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    # One row per partition: a global window over it is small by construction,
    # so broadcasting the offsets is bounded by the number of partitions.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"),
        F.sum("__rows").over(Window.partitionBy()).alias("__total"),
    )
    local = F.col(pos).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = sorted_rows.join(F.broadcast(offsets), part == F.col("__part"))
    numbered = numbered.withColumn(out_col, F.col("__offset") + local + F.lit(1))
    if total_col:
        numbered = numbered.withColumnRenamed("__total", total_col)
    return numbered.drop(pos, "__part", "__offset", "__total")


def tile_of(row_number: Column, total: Column, k: int) -> Column:
    """NTILE(k) from a 1-based row number and the row count.

    With q = total div k and r = total mod k, tiles 1..r hold q + 1 rows and
    the others q rows, filled in order.
    """
    q = F.call_function("div", total, F.lit(k))
    r = total % F.lit(k)
    big = r * (q + F.lit(1))
    first = F.call_function("div", row_number - F.lit(1), q + F.lit(1)) + F.lit(1)
    rest = r + F.call_function("div", row_number - big - F.lit(1), F.nullif(q, F.lit(0))) + F.lit(1)
    return F.when(row_number <= big, first).otherwise(rest).cast("int")


def exact_ntile(df: DataFrame, k: int, order: list[Column], out_col: str) -> DataFrame:
    """Add ``NTILE(k) OVER (ORDER BY order)`` without a single-partition window.

    ``order`` must end with a unique key so ties are broken deterministically.
    """
    rn, n = f"__rn_{out_col}", f"__n_{out_col}"
    numbered = row_numbers(df, order, rn, total_col=n)
    return numbered.withColumn(out_col, tile_of(F.col(rn), F.col(n), k)).drop(rn, n)
