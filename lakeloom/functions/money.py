"""Arithmetic on monetary amounts that are stored as doubles but represent whole cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when


def exact_sum(column: str) -> Column:
    """Sum two-decimal values so that the result does not depend on row order or partitioning.

    Over billions of rows, a plain sum of doubles accumulates whole cents of nondeterministic rounding error.
    Integers up to 2**53 add exactly, so values are summed as cents, which is much cheaper than decimal
    arithmetic. Values with more decimal places are not rounded and remain subject to floating-point error.
    """
    amount = col(column)
    cents = amount * 100
    rounded_cents = rint(cents)
    return (
        F.sum(when(rounded_cents / 100 == amount, rounded_cents).otherwise(cents)) / 100
    )


def round_to_cents(column: str) -> Column:
    """Cast an amount to a decimal rounded to cents, for comparison and ranking."""
    return col(column).try_cast("decimal(28,2)")


def net_amount(list_price: str, quantity: str, discount: str) -> Column:
    """Compute ``list_price * quantity * (1 - discount)`` in decimal arithmetic, rounded to cents."""
    gross = col(list_price).try_cast("decimal(16,2)") * col(quantity)
    return F.round(gross * (1 - col(discount).try_cast("decimal(7,4)")), 2)
