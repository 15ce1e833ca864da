"""Fragments of DuckDB SQL used by the check statements beside each analysis.

The check statements state each result a second, independent way in DuckDB
over the raw tables, registered as views under their table names.
"""

# A payment counts as revenue: status present and, trimmed of spaces and
# lower-cased, neither failed nor cancelled.
ELIGIBLE = (
    "payment_status IS NOT NULL "
    "AND lower(trim(payment_status, ' ')) NOT IN ('failed', 'cancelled')"
)

# The transactions table with channel and payment method trimmed of spaces.
CLEAN_TX = (
    "SELECT transaction_id, order_id, customer_id, store_id, transaction_date, "
    "trim(channel, ' ') AS channel, trim(payment_method, ' ') AS payment_method, "
    "payment_status, amount, refund_amount FROM transactions"
)

ELIGIBLE_TX = f"SELECT * FROM ({CLEAN_TX}) WHERE {ELIGIBLE}"


def month(col: str) -> str:
    return f"strftime({col}, '%Y-%m')"


def ratio(num: str, den: str, factor: int = 1) -> str:
    """factor * num / den rounded half away from zero to 2 places, exactly.

    Both operands have at most 2 decimal places, so scaled by 100 they are
    integers; the rounding is done in HUGEINT arithmetic.
    """
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    cents = f"sign({n}) * sign({d}) * ((2 * abs({n}) * {100 * factor} + abs({d})) // (2 * abs({d})))"
    return (
        f"(CASE WHEN ({num}) IS NULL OR ({den}) IS NULL OR ({den}) = 0 THEN NULL "
        f"ELSE CAST({cents} / 100.0 AS DECIMAL(18,2)) END)"
    )


def money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(28,2))"
