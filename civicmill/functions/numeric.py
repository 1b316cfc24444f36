"""Exact decimal parsing and rounding."""

from __future__ import annotations

# Limit the exponent to four digits, because rescaling a number such as 1e-999999999 would stall the task.
_DECIMAL_NUMBER = r"\A *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d{1,4})? *\z"


def parse_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    return f"if({text} RLIKE r'{_DECIMAL_NUMBER}', try_cast({text} AS decimal({precision}, {scale})), NULL)"


def null_if_out_of_range(value: str, lower_bound: str, upper_bound: str) -> str:
    """Return the value if it is within the inclusive bounds, otherwise null."""
    return f"if({value} >= {lower_bound} AND {value} <= {upper_bound}, {value}, NULL)"


def rounded_ratio(
    numerator: str, denominator: str, places: int = 0, per: int = 1
) -> str:
    """Return ``per * numerator / denominator`` rounded half away from zero, or null if the denominator is zero.

    Decimal division already rounds, and double rounding can be off by one in the last place.
    Integer division truncates after one extra digit instead, so the result is rounded only once.
    """
    scale_factor = 10 ** (places + 1)
    scaled = f"cast({numerator} AS decimal(20, 0)) * {per * scale_factor}"
    return f"if({denominator} = 0, NULL, round(({scaled} div {denominator}) / {scale_factor}.0, {places}))"


def percentage(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return f"cast({rounded_ratio(part, total, places=1, per=100)} AS decimal(5, 1))"
