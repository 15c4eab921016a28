"""Business measures and money formatting, each defined once.

A purchase is a line with a positive BRL amount and a refund one with a negative
amount; a zero line is neither but still counts as a line.  Sums stay exact
decimals and every rounded ratio is rounded once, half away from zero, from the
exact quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(22,2)"


def is_purchase(amount: Column) -> Column:
    return amount > 0


def is_refund(amount: Column) -> Column:
    return amount < 0


def sum_if(condition: Column, value: Column) -> Column:
    """Sum of `value` over matching rows; NULL when no row matches."""
    return F.sum(F.when(condition, value))


def ratio(numerator: Column, denominator: Column, scale: int, factor: int = 1) -> Column:
    """round(factor * numerator / denominator, scale), NULL for a NULL or zero divisor.

    The numerator is widened to 18 decimal places before dividing, so the single
    rounding step sees the exact quotient to that depth.
    """
    num = numerator if factor == 1 else numerator * F.lit(factor)
    num = num.cast("decimal(38,18)")
    return F.round(F.try_divide(num, F.when(denominator != 0, denominator)), scale)


def mean(total: Column, count: Column, scale: int = 2) -> Column:
    return ratio(total, count, scale)


def _grouped(value: Column, thousands: str, decimal_mark: str) -> Column:
    """Two-decimal text of `value` with the given separators and a leading '-'."""
    rounded = F.round(value.cast("decimal(38,2)"), 2)
    text = F.format_number(F.abs(rounded), 2)
    text = F.translate(text, ",.", thousands + decimal_mark)
    return F.concat(F.when(rounded < 0, F.lit("-")).otherwise(F.lit("")), text)


def money_text(value: Column) -> Column:
    """'1,234,567.50' style text: ',' between thousands, '.' before the cents."""
    return F.when(value.isNotNull(), _grouped(value, ",", "."))


def brl_text(value: Column) -> Column:
    """Brazilian display money: 'R$ 1.234,56', with '-' after 'R$ ' when negative."""
    return F.when(value.isNotNull(), F.concat(F.lit("R$ "), _grouped(value, ".", ",")))


def brl_count_text(value: Column) -> Column:
    """A count with '.' between thousands: '12.345'."""
    return F.translate(F.format_number(value.cast("long"), 0), ",", ".")


def card_label(name: Column, digits: Column) -> Column:
    """'Name (****1234)'; NULL when either part is NULL."""
    return F.concat(name, F.lit(" (****"), digits, F.lit(")"))
