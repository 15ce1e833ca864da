"""Column expressions shared by all reports.

* Labels are cleaned by removing U+0020 spaces at both ends only; tabs,
  inner spaces and case are kept.
* A payment counts as revenue ("eligible") when its status is present and,
  trimmed and lower-cased, is neither failed nor cancelled. Unknown statuses
  are kept, so the rule is a deny-list.
* Months are grouped on the first day of the month (a date, cheap to hash)
  and formatted as ``yyyy-MM`` only on the small aggregated result.
* Ratios are exact quotients rounded half away from zero, computed with
  decimal and integer arithmetic so no intermediate rounding can move a
  value across a rounding boundary.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_SUM = DecimalType(28, 2)

# Payment statuses that never count as revenue, compared trimmed and lower-cased.
EXCLUDED_STATUSES = ("failed", "cancelled")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_label(c) -> Column:
    """Remove U+0020 spaces at both ends; Spark's trim leaves tabs alone."""
    return F.trim(_col(c))


def folded(c) -> Column:
    """A label trimmed of spaces and lower-cased, for case-blind comparison."""
    return F.lower(F.trim(_col(c)))


def is_eligible(status="payment_status", excluded=EXCLUDED_STATUSES) -> Column:
    """True for payments that count as revenue; NULL status is not eligible.

    ``excluded`` lists the statuses that never count; they are compared
    trimmed and lower-cased, so any spelling of them is excluded.
    """
    s = _col(status)
    return s.isNotNull() & ~folded(s).isin(*[e.strip().lower() for e in excluded])


def is_failed_or_cancelled(status="payment_status") -> Column:
    return F.coalesce(folded(status).isin(*EXCLUDED_STATUSES), F.lit(False))


def month_start(ts="transaction_date") -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_label(d) -> Column:
    """A date as ``yyyy-MM``."""
    return F.date_format(_col(d), "yyyy-MM")


def money_sum(c) -> Column:
    """Sum of a money column, NULLs skipped, NULL when all are NULL."""
    return F.sum(_col(c)).cast(MONEY_SUM)


def difference(a, b) -> Column:
    """a - b as a money total; NULL when either side is NULL."""
    return (_col(a) - _col(b)).cast(MONEY_SUM)


def ratio(num, den, factor: int = 1, scale: int = 2) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    NULL when ``den`` is 0 or NULL or ``num`` is NULL. The quotient is taken
    as an integer division (truncating toward zero) at one more place than
    needed; the final cast to ``scale`` places then rounds half away from
    zero exactly, because the digits dropped by the truncation cannot change
    the rounding decision.
    """
    shift = Decimal(10) ** (scale + 1)
    scaled = _col(num) * F.lit(shift * factor)
    q = F.call_function("div", scaled, F.nullif(_col(den), F.lit(0)))
    return (q * F.lit(Decimal(1) / shift)).cast(DecimalType(18, scale))


def truncated_mean(total, count, scale: int = 1) -> Column:
    """Integer part of total / count, shown with ``scale`` decimal places."""
    q = F.call_function("div", _col(total), F.nullif(_col(count), F.lit(0)))
    return q.cast(DecimalType(18, scale))


def days_between(start_date, end_date) -> Column:
    """Whole days from ``start_date`` to ``end_date`` (negative if later)."""
    return F.datediff(_col(end_date), _col(start_date))


def date_literal(value) -> Column:
    """A date literal from a ``datetime.date`` or an ISO ``yyyy-mm-dd`` string."""
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def with_growth(per: DataFrame, value: str, partition: list[str]) -> DataFrame:
    """Add previous_<value> (the preceding calendar month only) and growth_pct.

    ``per`` has one row per partition key and month, the month in column
    ``_month`` (first day of the month). The window runs over these
    aggregated months, a few dozen rows per key; a gap month leaves the
    previous value NULL, so growth is always against the calendar month
    before.
    """
    w = Window.partitionBy(*partition).orderBy("_month")
    prev_month = F.lag("_month").over(w)
    prev_value = F.lag(value).over(w)
    adjacent = prev_month == F.add_months(F.col("_month"), -1)
    prev = F.when(adjacent, prev_value)
    return per.withColumn(f"previous_{value}", prev.cast("decimal(28,2)")).withColumn(
        "growth_pct",
        ratio(F.col(value) - F.col(f"previous_{value}"), F.col(f"previous_{value}"), factor=100),
    )
