"""Number parsing, price validation and exact money conversion.

Everything here is a built-in column expression, so it stays inside
whole-stage code generation and never raises under ANSI mode: text that is
not a number becomes NULL instead of failing the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidflow.schemas import MAX_ABS_PRICE, MONEY_DECIMAL, PRICE_DECIMAL, RATE_DECIMAL

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# A price field of a landed file: a decimal number, NaN or Infinity, optional sign.
PRICE_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+|NaN|Infinity)$"
# Text that Java reads as a double: PRICE_TEXT plus an optional exponent.
DOUBLE_TEXT = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)$"

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove surrounding white space (any Java ``\\s`` character)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def parse_price_text(text: Column | str) -> Column:
    """Double of a trimmed decimal / NaN / Infinity text (optional sign), else NULL."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(PRICE_TEXT), trimmed.try_cast("double"))


def parse_double_text(text: Column | str) -> Column:
    """Double that a trimmed text spells (exponent allowed), else NULL."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(DOUBLE_TEXT), trimmed.try_cast("double"))


def parse_rate(text: Column | str) -> Column:
    """A trimmed finite decimal rate as DECIMAL(18,6), else NULL (junk, NaN, overflow)."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast(RATE_DECIMAL))


def parse_exact_rate(text: Column | str) -> Column:
    """A trimmed finite decimal rate with up to 18 decimals, to tell rates apart before they are rounded, else NULL."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("decimal(38,18)"))


def is_valid_price(price: Column | str) -> Column:
    """Non-NULL, finite and below 10^12 in absolute value; zero and negatives are valid."""
    price = _col(price)
    return price.isNotNull() & ~F.isnan(price) & (F.abs(price) < F.lit(MAX_ABS_PRICE))


def price_reason(price: Column | str) -> Column:
    """Why a price is dropped: missing, not_a_number, infinite or too_large; NULL when valid."""
    price = _col(price)
    return (
        F.when(price.isNull(), F.lit("missing"))
        .when(F.isnan(price), F.lit("not_a_number"))
        .when(F.abs(price) == F.lit(float("inf")), F.lit("infinite"))
        .when(F.abs(price) >= F.lit(MAX_ABS_PRICE), F.lit("too_large"))
    )


def to_price_decimal(price: Column | str) -> Column:
    """A valid double price as DECIMAL(18,6); NULL for invalid prices."""
    price = _col(price)
    return F.when(is_valid_price(price), price.cast(PRICE_DECIMAL))


def convert_price(price: Column | str, rate: Column | str, factor: float | str | None = None) -> Column:
    """``price * rate [* factor]`` in exact decimals, rounded half to even to 3 places.

    ``price`` is a double (taken to 6 places), ``rate`` a DECIMAL(18,6).  The
    optional factor (up to 3 decimals) is applied before the single final rounding.
    """
    price, rate = to_price_decimal(price), _col(rate)
    if factor is None:
        return F.bround(price * rate, 3).cast(MONEY_DECIMAL)
    # The whole product needs over 38 digits, which Spark would cut.  Whole and
    # fractional units are multiplied apart; an even number of thousandths is
    # set aside, which changes no tie, and the small rest is rounded.
    rate = rate * factor_literal(factor)
    fraction = (price % F.lit(1)).cast("decimal(6,6)")
    units = (price - fraction).cast("decimal(12,0)") * rate
    rest = units % F.lit("0.002").cast("decimal(4,3)")
    return ((units - rest).cast(MONEY_DECIMAL) + F.bround(rest + fraction * rate, 3)).cast(MONEY_DECIMAL)


def factor_literal(factor: float | str) -> Column:
    """An exact decimal literal with just the digits the factor needs (1.025 is DECIMAL(4,3)).

    A narrow literal keeps the product's scale as high as Spark's 38-digit
    decimals allow, so the final half-even rounding sees the exact digits.
    """
    text = format(Decimal(str(factor)).normalize(), "f")
    digits = text.lstrip("-").replace(".", "").lstrip("0") or "0"
    scale = len(text.split(".")[1]) if "." in text else 0
    precision = max(len(digits), scale, 1)
    return F.lit(text).cast(f"decimal({precision},{scale})")


def bround_double(value: Column | str, scale: int = 3) -> Column:
    """Round a double half to even, judging ties on its shortest decimal form."""
    return F.bround(_col(value), scale)
