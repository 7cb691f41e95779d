"""Column functions: dates, numbers and error markers."""

from bidflow.functions.dates import convert_date, day_text, epoch_seconds_ntz, hour_text, parse_bid_hour, strict_convert_date
from bidflow.functions.markers import error_flag, is_error, is_error_like, is_error_regex, is_priced
from bidflow.functions.numbers import (
    bround_double,
    convert_price,
    is_valid_price,
    parse_double_text,
    parse_price_text,
    parse_rate,
    price_reason,
    strip_space,
    to_price_decimal,
)

__all__ = [
    "bround_double",
    "convert_date",
    "convert_price",
    "day_text",
    "epoch_seconds_ntz",
    "error_flag",
    "hour_text",
    "is_error",
    "is_error_like",
    "is_error_regex",
    "is_priced",
    "is_valid_price",
    "parse_bid_hour",
    "parse_double_text",
    "parse_price_text",
    "parse_rate",
    "price_reason",
    "strict_convert_date",
    "strip_space",
    "to_price_decimal",
]
