"""Fixed schemas, market codes and defaults of the bid data.

Every input is bound to one of these schemas by position (CSV) or by name
(Parquet); schemas are never inferred, so a malformed file cannot change the
shape of a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Price columns of a bid record, in file order after motelId and bidDate.
MARKETS = ("HU", "UK", "NL", "US", "MX", "AU", "CA", "CN", "KR", "BE", "I", "JP", "IN", "HN", "GY", "DE")

# Markets whose prices are cleaned, converted and enriched, in tie-break order.
TARGET_MARKETS = ("US", "CA", "MX")

# Substring that marks a provider error in the HU column (case-sensitive).
ERROR_MARKER = "ERROR"

# Currency of the converted prices and the extra factor of the rate report.
DEFAULT_CURRENCY = "EUR"
RATE_REPORT_FACTOR = 1.025

# A price is valid when finite and below this bound in absolute value.
MAX_ABS_PRICE = 1e12

# Exact types of money values: USD prices and rates to 6 places, results to 3.
PRICE_DECIMAL = T.DecimalType(18, 6)
RATE_DECIMAL = T.DecimalType(18, 6)
MONEY_DECIMAL = T.DecimalType(29, 3)

# Fields of a delivered bid record, in order.
BID_FIELDS = ("motelId", "bidDate") + MARKETS

BID_SCHEMA = T.StructType(
    [T.StructField("motelId", T.StringType()), T.StructField("bidDate", T.StringType()), T.StructField("HU", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MARKETS[1:]]
)

RATE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("ValidFrom", "CurrencyName", "CurrencyCode", "ExchangeRate")]
)

MOTEL_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("motelId", "motelName", "country")]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_modified", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
