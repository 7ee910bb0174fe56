"""Three rounding methods for report metrics. Each takes a SQL expression.

All round half to even, unlike Spark's ``round``, but they detect ties differently. For example,
1/80 is exactly 0.0125 but slightly larger as a double, so at three decimal places it rounds to
0.013 with ``round_binary`` and 0.012 with the other two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A mean of low-precision decimals, computed in doubles, is accurate to this many decimal places.
_RELIABLE_DECIMAL_PLACES = 13


def round_scaled(value: str, places: int) -> Column:
    """Multiply by a power of ten, round and divide back, as NumPy does."""
    return F.expr(f"rint(({value}) * 1e{places}) / 1e{places}")


def round_binary(value: str, places: int) -> Column:
    """Round the exact binary value of the double, as Python's ``round`` does.

    Rounding error from scaling can create a false tie. The error is recovered exactly by splitting
    the value into high and low parts (Dekker's product), and its sign breaks the tie.
    """
    scale = f"1e{places}"
    scaled = f"({value}) * {scale}"
    high = f"double(float({value}))"
    error = f"({high} * {scale} - {scaled}) + (({value}) - {high}) * {scale}"
    tie_breaker = f"if(abs({scaled} % 1) = 0.5d, signum({error}) / 4, 0)"
    return F.expr(f"rint({scaled} + {tie_breaker}) / {scale}")


def round_decimal(value: str, places: int) -> Column:
    """Round a computed double as a decimal value, ignoring floating-point error."""
    return F.expr(f"{_scale_and_round_sql(value, places)} / 1e{places}")


def percent(fraction: str, places: int) -> Column:
    """Convert a fraction to a percentage, rounded like ``round_decimal``."""
    return F.expr(f"{_scale_and_round_sql(fraction, places + 2)} / 1e{places}")


def _scale_and_round_sql(value: str, places: int) -> str:
    # Small negative values round to -0.0; adding zero normalizes that to 0.0.
    return f"(rint(rint(({value}) * 1e{_RELIABLE_DECIMAL_PLACES}) / 1e{_RELIABLE_DECIMAL_PLACES - places}) + 0)"
