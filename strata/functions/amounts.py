"""Repair of sales amounts that should satisfy sales = quantity x |price|.

Both repairs read the original values of the row, so they are meant to be evaluated
in the same projection: (sales 100, quantity 2, price 0) becomes (0, 2, 50), and the
consistency check reports what remains inconsistent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def negated(amount: Column) -> Column:
    """The amount with its sign changed; NULL for the smallest BIGINT, which has no counterpart."""
    return F.try_subtract(F.lit(0).cast("bigint"), amount)


def expected_sales(quantity: Column, price: Column) -> Column:
    """quantity x |price|; NULL when either is NULL or the product overflows."""
    return F.try_multiply(quantity, F.when(price < 0, negated(price)).otherwise(price))


def repair_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """Use quantity x |price| when sales is NULL, not positive, or differs from it.

    A positive sales value survives when the product is unknown (NULL quantity or
    price), because the comparison is then unknown.
    """
    expected = expected_sales(quantity, price)
    broken = sales.isNull() | (sales <= 0) | (sales != expected)
    return F.when(broken, expected).otherwise(sales)


def repair_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Keep a positive price; otherwise sales / quantity truncated toward zero.

    The derived price is NULL when quantity is 0 or NULL or sales is NULL.
    """
    derived = F.when(quantity == -1, negated(sales)).otherwise(
        F.call_function("div", sales, F.when(~quantity.isin(0, -1), quantity)))
    return F.when(price > 0, price).otherwise(derived)
