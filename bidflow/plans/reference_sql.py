"""Reference SQL (DuckDB dialect) for the queries, as an independent statement of their results.

Each constant computes one query's rows directly from the tables, registered
as views under their own names (``bid_feed``, ``exchange_rates``, ``motels``,
``bid_file_lines``).  The tests run them with DuckDB and compare the results
with the Spark queries as multisets.  Shared pieces are small SQL fragments.
"""

from __future__ import annotations

HOUR_REGEX = r"\d{1,2}-\d{1,2}-\d{1,2}-\d{4}"


def _hour(col: str) -> str:
    """Timestamp of a valid ``H-d-M-yyyy`` hour text, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '{HOUR_REGEX}') THEN try_strptime({col}, '%H-%d-%m-%Y') END)"


def _hour_text(col: str) -> str:
    return f"strftime({col}, '%Y-%m-%d %H:00')"


def _trim(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _rate(col: str) -> str:
    """A trimmed finite decimal rate as DECIMAL(18,6), else NULL."""
    t = _trim(col)
    return rf"(CASE WHEN regexp_full_match({t}, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST({t} AS DECIMAL(18,6)) END)"


def _double(col: str, exponent: bool = True) -> str:
    """The double a trimmed text spells (decimal, NaN, Infinity; optional sign), else NULL."""
    t = _trim(col)
    exp = r"([eE][+-]?\d+)?" if exponent else ""
    return rf"(CASE WHEN regexp_full_match({t}, '[+-]?((\d+\.?\d*|\.\d+){exp}|NaN|Infinity)') THEN TRY_CAST({t} AS DOUBLE) END)"


def _valid(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}) AND abs({col}) < 1e12)"


def _rate_ctes(code: str = "EUR") -> str:
    return f"""
rate_lines AS (
  SELECT {_hour('ValidFrom')} AS bid_ts, {_rate('ExchangeRate')} AS rate
  FROM exchange_rates WHERE CurrencyCode = '{code}'
),
rate_values AS (
  SELECT bid_ts, count(DISTINCT rate) AS value_count, min(rate) AS min_rate
  FROM rate_lines WHERE bid_ts IS NOT NULL AND rate IS NOT NULL GROUP BY bid_ts
),
usable AS (SELECT bid_ts, min_rate AS rate FROM rate_values WHERE value_count = 1)"""


def _priced(where: str = "HU IS NOT NULL AND NOT contains(HU, 'ERROR')", keep: str = "") -> str:
    return f"""
hb AS (
  SELECT {keep}motelId, {_hour('bidDate')} AS bid_ts, US, CA, MX FROM bid_feed WHERE {where}
),
hbv AS (SELECT * FROM hb WHERE bid_ts IS NOT NULL),
long AS (
  SELECT {keep}motelId, bid_ts, 'US' AS losa, US AS p FROM hbv
  UNION ALL SELECT {keep}motelId, bid_ts, 'CA', CA FROM hbv
  UNION ALL SELECT {keep}motelId, bid_ts, 'MX', MX FROM hbv
),
vlong AS (SELECT * FROM long WHERE {_valid('p')})"""


def _eur(factor: str = "", code: str = "EUR", where: str = "HU IS NOT NULL AND NOT contains(HU, 'ERROR')") -> str:
    scaled = f" * {factor}" if factor else ""
    price = "CAST(p AS DECIMAL(16,6))" if factor else "CAST(p AS DECIMAL(18,6))"
    rate = f"CAST(rate{scaled} AS DECIMAL(22,9))" if factor else "rate"
    return f"""{_rate_ctes(code)},{_priced(where)},
eur AS (
  SELECT motelId, bid_ts, losa, CAST(round_even({price} * {rate}, 3) AS DECIMAL(29,3)) AS price_eur
  FROM vlong JOIN usable USING (bid_ts)
)"""


_MOTELS = """
motel_dim AS (SELECT DISTINCT motelId, motelName, country FROM motels)"""

EUR_BIDS_SQL = f"""WITH {_eur()}
SELECT motelId, {_hour_text('bid_ts')} AS bid_time, losa, price_eur FROM eur"""

EUR_BIDS_KEEP_NULL_MARKER_SQL = f"""WITH {_eur(where="HU IS NULL OR NOT contains(HU, 'ERROR')")}
SELECT motelId, {_hour_text('bid_ts')} AS bid_time, losa, price_eur FROM eur"""

EUR_BIDS_SCALED_FACTOR_SQL = f"""WITH {_eur(factor='1.025')}
SELECT motelId, {_hour_text('bid_ts')} AS bid_time, losa, price_eur FROM eur"""

BIDS_IN_CURRENCY_SQL = f"""WITH {_eur(code='GBP')}
SELECT motelId, {_hour_text('bid_ts')} AS bid_time, losa, 'GBP' AS currency, price_eur AS price_local FROM eur"""

EUR_BIDS_KEEP_UNRATED_SQL = f"""WITH {_rate_ctes()},{_priced()}
SELECT motelId, {_hour_text('bid_ts')} AS bid_time, losa,
       CAST(round_even(CAST(p AS DECIMAL(18,6)) * rate, 3) AS DECIMAL(29,3)) AS price_eur
FROM vlong LEFT JOIN usable USING (bid_ts)"""

ENRICHED_BIDS_SQL = f"""WITH {_eur()},{_MOTELS}
SELECT e.motelId, m.motelName, {_hour_text('e.bid_ts')} AS bid_time, e.losa, e.price_eur
FROM eur e JOIN motel_dim m ON e.motelId = m.motelId"""

ENRICHED_BIDS_KEEP_UNKNOWN_SQL = f"""WITH {_eur()},{_MOTELS}
SELECT e.motelId, m.motelName, {_hour_text('e.bid_ts')} AS bid_time, e.losa, e.price_eur
FROM eur e LEFT JOIN motel_dim m ON e.motelId = m.motelId"""

BIDS_UNKNOWN_MOTEL_SQL = f"""WITH {_eur()},{_MOTELS}
SELECT motelId, {_hour_text('bid_ts')} AS bid_time, losa, price_eur
FROM eur e WHERE motelId IS NULL OR motelId NOT IN (SELECT motelId FROM motel_dim)"""

MOTELS_WITHOUT_BIDS_SQL = f"""WITH {_eur()},{_MOTELS}
SELECT motelId, motelName, country FROM motel_dim
WHERE motelId NOT IN (SELECT motelId FROM eur WHERE motelId IS NOT NULL)"""

MOTEL_MARKET_COVERAGE_SQL = f"""WITH {_eur()},{_MOTELS}
SELECT m.motelId,
       count(*) FILTER (WHERE e.losa = 'US') AS us_bids,
       count(*) FILTER (WHERE e.losa = 'CA') AS ca_bids,
       count(*) FILTER (WHERE e.losa = 'MX') AS mx_bids
FROM motel_dim m LEFT JOIN eur e ON e.motelId = m.motelId
GROUP BY m.motelId"""

MOTEL_TABLE_SQL = "SELECT DISTINCT motelId, motelName, country FROM motels"

WIDE_EUR_BIDS_SQL = f"""WITH {_rate_ctes()},{_priced()},
w AS (
  SELECT motelId, bid_ts, rate,
    CASE WHEN {_valid('US')} THEN CAST(round_even(CAST(US AS DECIMAL(18,6)) * rate, 3) AS DECIMAL(29,3)) END AS us_eur,
    CASE WHEN {_valid('CA')} THEN CAST(round_even(CAST(CA AS DECIMAL(18,6)) * rate, 3) AS DECIMAL(29,3)) END AS ca_eur,
    CASE WHEN {_valid('MX')} THEN CAST(round_even(CAST(MX AS DECIMAL(18,6)) * rate, 3) AS DECIMAL(29,3)) END AS mx_eur
  FROM hbv JOIN usable USING (bid_ts)
)
SELECT motelId, {_hour_text('bid_ts')} AS bid_time, us_eur, ca_eur, mx_eur FROM w
WHERE us_eur IS NOT NULL OR ca_eur IS NOT NULL OR mx_eur IS NOT NULL"""

MARKET_PRICE_SPREAD_SQL = f"""WITH {_rate_ctes()},{_priced()},
w AS (
  SELECT motelId, bid_ts,
    CASE WHEN {_valid('US')} THEN CAST(round_even(CAST(US AS DECIMAL(18,6)) * rate, 3) AS DECIMAL(29,3)) END AS us,
    CASE WHEN {_valid('CA')} THEN CAST(round_even(CAST(CA AS DECIMAL(18,6)) * rate, 3) AS DECIMAL(29,3)) END AS ca,
    CASE WHEN {_valid('MX')} THEN CAST(round_even(CAST(MX AS DECIMAL(18,6)) * rate, 3) AS DECIMAL(29,3)) END AS mx
  FROM hbv JOIN usable USING (bid_ts)
),
c AS (
  SELECT *, (us IS NOT NULL)::INT + (ca IS NOT NULL)::INT + (mx IS NOT NULL)::INT AS n,
         least(us, ca, mx) AS lo, greatest(us, ca, mx) AS hi FROM w
)
SELECT motelId, {_hour_text('bid_ts')} AS bid_time,
       CASE WHEN us = lo THEN 'US' WHEN ca = lo THEN 'CA' ELSE 'MX' END AS cheapest_losa,
       CAST(hi - lo AS DECIMAL(30,3)) AS spread_eur, n AS market_count
FROM c WHERE n >= 2"""

CHEAPEST_BID_PER_MOTEL_HOUR_SQL = f"""WITH {_eur()},
o AS (SELECT *, CASE losa WHEN 'US' THEN 0 WHEN 'CA' THEN 1 ELSE 2 END AS ord FROM eur WHERE motelId IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY motelId, bid_ts ORDER BY price_eur, ord) AS rn FROM o)
SELECT motelId, {_hour_text('bid_ts')} AS bid_time, losa, price_eur FROM r WHERE rn = 1"""

TOP3_CHEAPEST_MOTELS_PER_HOUR_MARKET_SQL = f"""WITH {_eur()},{_MOTELS},
pm AS (
  SELECT e.bid_ts, e.losa, e.motelId, m.motelName, min(e.price_eur) AS price_eur
  FROM eur e JOIN motel_dim m ON e.motelId = m.motelId GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY bid_ts, losa ORDER BY price_eur, motelId) AS rank FROM pm)
SELECT {_hour_text('bid_ts')} AS bid_time, losa, CAST(rank AS INTEGER) AS rank, motelId, motelName, price_eur
FROM r WHERE rank <= 3"""

HOURLY_MARKET_PRICE_STATS_SQL = f"""WITH {_eur()}
SELECT {_hour_text('bid_ts')} AS bid_time, losa, count(*) AS bid_count, min(price_eur) AS min_eur,
       max(price_eur) AS max_eur, CAST(sum(price_eur) AS DECIMAL(38,3)) AS sum_eur,
       CAST(sum(price_eur) AS DOUBLE) / count(*) AS avg_eur
FROM eur GROUP BY bid_ts, losa"""

DAILY_MOTEL_MARKET_PRICES_SQL = f"""WITH {_eur()}
SELECT motelId, strftime(bid_ts, '%Y-%m-%d') AS bid_day, losa, count(*) AS bid_count, min(price_eur) AS min_eur,
       max(price_eur) AS max_eur, CAST(sum(price_eur) AS DOUBLE) / count(*) AS avg_eur
FROM eur WHERE motelId IS NOT NULL GROUP BY ALL"""

CHEAPEST_MOTEL_PER_COUNTRY_DAY_SQL = f"""WITH {_eur()},{_MOTELS},
j AS (
  SELECT m.country, strftime(e.bid_ts, '%Y-%m-%d') AS bid_day, e.motelId, m.motelName, e.bid_ts, e.losa, e.price_eur,
         CASE e.losa WHEN 'US' THEN 0 WHEN 'CA' THEN 1 ELSE 2 END AS ord
  FROM eur e JOIN motel_dim m ON e.motelId = m.motelId WHERE m.country IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY country, bid_day ORDER BY price_eur, motelId, ord, bid_ts) AS rn FROM j)
SELECT country, bid_day, motelId, motelName, {_hour_text('bid_ts')} AS bid_time, losa, price_eur FROM r WHERE rn = 1"""

MOTEL_PRICE_CHANGES_SQL = f"""WITH {_eur()},
m AS (SELECT motelId, losa, bid_ts, min(price_eur) AS price_eur FROM eur WHERE motelId IS NOT NULL GROUP BY ALL),
l AS (
  SELECT *, lag(bid_ts) OVER w AS prev_ts, lag(price_eur) OVER w AS prev_price_eur
  FROM m WINDOW w AS (PARTITION BY motelId, losa ORDER BY bid_ts)
)
SELECT motelId, losa, {_hour_text('bid_ts')} AS bid_time, price_eur, {_hour_text('prev_ts')} AS prev_time, prev_price_eur,
       CAST(price_eur - prev_price_eur AS DECIMAL(30,3)) AS price_change
FROM l"""

MOTEL_PRICE_VOLATILITY_SQL = f"""WITH {_eur()},
h AS (SELECT motelId, losa, bid_ts, min(price_eur) AS price_eur FROM eur WHERE motelId IS NOT NULL GROUP BY ALL)
SELECT motelId, losa, strftime(bid_ts, '%Y-%m-%d') AS bid_day, count(*) AS hours, min(price_eur) AS min_eur,
       max(price_eur) AS max_eur, sum(price_eur)::DOUBLE / count(*) AS avg_eur,
       CASE WHEN min(price_eur) > 0 THEN (max(price_eur) - min(price_eur))::DOUBLE / min(price_eur)::DOUBLE END AS relative_range
FROM h GROUP BY ALL"""

ASOF_EUR_BIDS_SQL = f"""WITH {_rate_ctes()},{_priced()},
a AS (
  SELECT v.motelId, v.bid_ts, v.losa, v.p, u.bid_ts AS rate_ts, u.rate
  FROM vlong v ASOF JOIN usable u ON v.bid_ts >= u.bid_ts
)
SELECT motelId, {_hour_text('bid_ts')} AS bid_time, losa,
       CAST(round_even(CAST(p AS DECIMAL(18,6)) * rate, 3) AS DECIMAL(29,3)) AS price_eur,
       {_hour_text('rate_ts')} AS rate_time
FROM a"""

ASOF_RATE_AGE_PROFILE_SQL = f"""WITH {_rate_ctes()},{_priced()},
a AS (SELECT v.bid_ts, u.bid_ts AS rate_ts FROM vlong v ASOF JOIN usable u ON v.bid_ts >= u.bid_ts)
SELECT CAST(date_diff('hour', rate_ts, bid_ts) AS BIGINT) AS rate_age_hours, count(*) AS price_count FROM a GROUP BY ALL"""

BIDS_WITHOUT_RATE_SQL = f"""WITH {_rate_ctes()},{_priced()}
SELECT v.motelId, {_hour_text('v.bid_ts')} AS bid_time, v.losa, v.p AS price_usd,
       CASE WHEN r.value_count >= 2 THEN 'conflict' ELSE 'missing' END AS rate_status
FROM vlong v LEFT JOIN rate_values r USING (bid_ts)
WHERE r.value_count IS NULL OR r.value_count <> 1"""

PRICE_TRIPLE_RATE_COUNTS_SQL = f"""WITH {_rate_ctes()},{_priced()}
SELECT US, CA, MX, rate, count(*) AS bid_count FROM hbv JOIN usable USING (bid_ts) GROUP BY ALL"""

PRICE_TRIPLE_COUNTS_SQL = """
SELECT US, CA, MX, count(*) AS bid_count FROM bid_feed
WHERE HU IS NOT NULL AND NOT contains(HU, 'ERROR') GROUP BY ALL"""

INVALID_PRICE_REPORT_SQL = """
WITH p AS (
  SELECT 'US' AS losa, US AS v FROM bid_feed WHERE HU IS NOT NULL AND NOT contains(HU, 'ERROR')
  UNION ALL SELECT 'CA', CA FROM bid_feed WHERE HU IS NOT NULL AND NOT contains(HU, 'ERROR')
  UNION ALL SELECT 'MX', MX FROM bid_feed WHERE HU IS NOT NULL AND NOT contains(HU, 'ERROR')
),
r AS (
  SELECT losa, CASE WHEN v IS NULL THEN 'missing' WHEN isnan(v) THEN 'not_a_number'
                    WHEN isinf(v) THEN 'infinite' WHEN abs(v) >= 1e12 THEN 'too_large' END AS reason
  FROM p
)
SELECT losa, reason, count(*) AS price_count FROM r WHERE reason IS NOT NULL GROUP BY ALL"""

TYPED_BID_ITEMS_SQL = f"""
SELECT motelId AS MotelID, bidDate AS date, {_double('HU', exponent=False)} AS HU,
       UK, NL, US, MX, AU, CA, CN, KR, BE, I, JP, "IN", HN, GY, DE
FROM bid_feed WHERE HU IS NOT NULL AND NOT contains(HU, 'ERROR')"""

TYPED_ERROR_ITEMS_SQL = """
SELECT motelId AS MotelID, bidDate AS date, HU AS error FROM bid_feed WHERE contains(HU, 'ERROR')"""

ERRONEOUS_COUNTS_SQL = """
SELECT bidDate, HU, count(*) AS error_count FROM bid_feed WHERE contains(HU, 'ERROR') GROUP BY bidDate, HU"""

MOTEL_ERROR_COUNTS_SQL = """
SELECT motelId, bidDate, HU, count(*) AS error_count FROM bid_feed WHERE HU LIKE '%ERROR%' GROUP BY ALL"""

DAILY_ERROR_COUNTS_SQL = f"""
SELECT strftime({_hour('bidDate')}, '%Y-%m-%d') AS bid_day, HU, count(*) AS error_count
FROM bid_feed WHERE contains(HU, 'ERROR') AND {_hour('bidDate')} IS NOT NULL GROUP BY ALL"""

HOURLY_ERROR_RATE_SQL = f"""WITH h AS (SELECT {_hour('bidDate')} AS bid_ts, HU FROM bid_feed)
SELECT {_hour_text('bid_ts')} AS bid_time, count(*) AS total_rows,
       count(*) FILTER (WHERE contains(HU, 'ERROR')) AS error_rows,
       (count(*) FILTER (WHERE contains(HU, 'ERROR')))::DOUBLE / count(*) AS error_share
FROM h WHERE bid_ts IS NOT NULL GROUP BY bid_ts"""

BID_ROW_BALANCE_SQL = f"""WITH h AS (SELECT {_hour('bidDate')} AS bid_ts, HU FROM bid_feed)
SELECT {_hour_text('bid_ts')} AS bid_time,
       count(*) FILTER (WHERE contains(HU, 'ERROR')) AS error_rows,
       count(*) FILTER (WHERE HU IS NOT NULL AND NOT contains(HU, 'ERROR')) AS priced_rows,
       count(*) FILTER (WHERE HU IS NULL) AS null_marker_rows,
       count(*) AS total_rows
FROM h GROUP BY bid_ts"""

BID_DATE_NORMALIZATION_SQL = f"""
SELECT bidDate, {_hour_text(_hour('bidDate'))} AS bid_time, count(*) AS row_count FROM bid_feed GROUP BY bidDate"""

ERROR_MESSAGE_CATALOG_SQL = f"""WITH e AS (SELECT HU, motelId, {_hour('bidDate')} AS bid_ts FROM bid_feed WHERE contains(HU, 'ERROR'))
SELECT HU, count(*) AS error_rows, count(DISTINCT motelId) AS motel_count,
       {_hour_text('min(bid_ts)')} AS first_bid_time, {_hour_text('max(bid_ts)')} AS last_bid_time
FROM e GROUP BY HU"""

MOTEL_ERROR_SHARE_SQL = """
SELECT motelId, count(*) AS total_rows, count(*) FILTER (WHERE contains(HU, 'ERROR')) AS error_rows,
       (count(*) FILTER (WHERE contains(HU, 'ERROR')))::DOUBLE / count(*) AS error_share
FROM bid_feed WHERE motelId IS NOT NULL GROUP BY motelId"""

TOP_ERROR_MOTELS_SQL = """
WITH c AS (SELECT motelId, count(*) AS error_rows FROM bid_feed WHERE motelId IS NOT NULL AND contains(HU, 'ERROR') GROUP BY motelId)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY error_rows DESC, motelId) AS INTEGER) AS rank, motelId, error_rows FROM c
) WHERE rank <= 10"""

TOP_MOTELS_BY_BIDS_SQL = """
WITH c AS (SELECT motelId, count(*) AS row_count FROM bid_feed WHERE motelId IS NOT NULL GROUP BY motelId)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY row_count DESC, motelId) AS INTEGER) AS rank, motelId, row_count FROM c
) WHERE rank <= 20"""

DUPLICATE_BID_ROWS_SQL = """
SELECT motelId, bidDate, HU, UK, NL, US, MX, AU, CA, CN, KR, BE, I, JP, "IN", HN, GY, DE, count(*) AS copies
FROM bid_feed GROUP BY ALL HAVING count(*) >= 2"""

BID_ERROR_FLAGS_SQL = """
SELECT motelId, bidDate, HU, coalesce(contains(HU, 'ERROR'), false) AS is_error FROM bid_feed"""

EUR_RATE_TABLE_SQL = f"""WITH {_rate_ctes()}
SELECT {_hour_text('bid_ts')} AS bid_time, rate FROM usable"""

EUR_RATE_HOURLY_CHANGE_SQL = f"""WITH {_rate_ctes()},
l AS (SELECT bid_ts, rate, lag(bid_ts) OVER (ORDER BY bid_ts) AS prev_ts, lag(rate) OVER (ORDER BY bid_ts) AS prev_rate FROM usable)
SELECT {_hour_text('bid_ts')} AS bid_time, rate, {_hour_text('prev_ts')} AS prev_time, prev_rate,
       CAST(rate - prev_rate AS DECIMAL(19,6)) AS rate_change
FROM l"""

RATE_GAPS_SQL = f"""WITH {_rate_ctes()},
span AS (SELECT min(bid_ts) AS lo, max(bid_ts) AS hi FROM usable),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS bid_ts FROM span WHERE lo IS NOT NULL)
SELECT {_hour_text('g.bid_ts')} AS bid_time, CASE WHEN r.value_count >= 2 THEN 'conflict' ELSE 'missing' END AS gap_status
FROM grid g LEFT JOIN rate_values r USING (bid_ts)
WHERE g.bid_ts NOT IN (SELECT bid_ts FROM usable)"""

RATE_CONFLICTS_SQL = f"""WITH c AS (
  SELECT CurrencyCode, {_hour('ValidFrom')} AS bid_ts, {_rate('ExchangeRate')} AS rate FROM exchange_rates WHERE CurrencyCode IS NOT NULL
)
SELECT CurrencyCode, {_hour_text('bid_ts')} AS bid_time, count(DISTINCT rate) AS value_count, min(rate) AS min_rate, max(rate) AS max_rate
FROM c WHERE bid_ts IS NOT NULL AND rate IS NOT NULL GROUP BY CurrencyCode, bid_ts HAVING count(DISTINCT rate) >= 2"""

RATE_REPORT_SQL = f"""
SELECT ValidFrom, CurrencyName, CurrencyCode, ExchangeRate,
       CAST(round_even(CAST(CAST({_double('ExchangeRate')} * 1.025 AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) AS usd_convertion
FROM (SELECT DISTINCT ValidFrom, CurrencyName, CurrencyCode, ExchangeRate FROM exchange_rates)"""

RATE_REPORT_PREVIEW_SQL = f"""SELECT * FROM ({RATE_REPORT_SQL})
ORDER BY ValidFrom NULLS FIRST, CurrencyName NULLS FIRST, CurrencyCode NULLS FIRST, ExchangeRate NULLS FIRST, usd_convertion NULLS FIRST
LIMIT 20"""

RATE_LINE_MAPPING_SQL = f"""
SELECT ValidFrom, {_double('ExchangeRate')} * 1.025 AS scaled_rate FROM exchange_rates"""

MOTEL_RECOMMENDATION_SQL = f"""WITH {_eur()},{_MOTELS},
pm AS (
  SELECT motelId, losa, count(*) AS bid_count, min(price_eur) AS min_eur,
         CAST(round_even(sum(price_eur) / count(*), 3) AS DECIMAL(29,3)) AS avg_eur
  FROM eur WHERE motelId IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
),
j AS (SELECT p.*, m.motelName, m.country FROM pm p JOIN motel_dim m USING (motelId) WHERE m.country IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY losa, country ORDER BY avg_eur, bid_count DESC, motelId) AS rank FROM j)
SELECT losa, country, CAST(rank AS INTEGER) AS rank, motelId, motelName, bid_count, avg_eur, min_eur FROM r WHERE rank <= 5"""

# Landed lines: cleaned text and its comma-split fields.
_LINES = r"""
cl AS (
  SELECT file_name, file_modified, line_no, value,
         regexp_replace(regexp_replace(value, '\r$', ''), '^' || chr(65279), '') AS line
  FROM bid_file_lines
),
fl AS (SELECT *, string_split(line, ',') AS f FROM cl)"""


def _field(i: int) -> str:
    raw = f"f[{i + 1}]"
    return f"(CASE WHEN regexp_full_match({raw}, '\".*\"') THEN {raw}[2:-2] ELSE {raw} END)"


def _text_field(i: int) -> str:
    return f"nullif({_field(i)}, '')"


_PRICE_COLUMNS = ("UK", "NL", "US", "MX", "AU", "CA", "CN", "KR", "BE", "I", "JP", "IN", "HN", "GY", "DE")

_SCAN_SELECT = ",\n  ".join(
    [f"{_text_field(0)} AS motelId", f"{_text_field(1)} AS bidDate", f"{_text_field(2)} AS HU"]
    + [f'{_double(_field(i), exponent=False)} AS "{m}"' for i, m in enumerate(_PRICE_COLUMNS, start=3)]
)

_SCAN = f"""{_LINES},
scan AS (
  SELECT file_name, line_no, file_modified,
  {_SCAN_SELECT}
  FROM fl WHERE line <> '' AND f[1] <> 'motelId'
)"""

BID_LINES_SCAN_SQL = f"""WITH {_SCAN}
SELECT * EXCLUDE (file_modified) FROM scan"""

LATENESS_PROFILE_SQL = f"""WITH {_SCAN},
h AS (SELECT file_modified, {_hour('bidDate')} AS bid_ts FROM scan)
SELECT CAST(floor(date_diff('second', bid_ts + INTERVAL 1 HOUR, file_modified) / 3600) AS BIGINT) AS lateness_hours,
       count(*) AS line_count
FROM h WHERE bid_ts IS NOT NULL GROUP BY ALL"""

FILE_INGEST_AUDIT_SQL = f"""WITH {_SCAN},
per_file AS (SELECT file_name, max(file_modified) AS file_modified, count(*) AS line_count FROM bid_file_lines GROUP BY file_name),
per_scan AS (
  SELECT file_name, count(*) AS data_rows, count(*) FILTER (WHERE contains(HU, 'ERROR')) AS error_rows,
         min({_hour('bidDate')}) AS lo, max({_hour('bidDate')}) AS hi
  FROM scan GROUP BY file_name
)
SELECT p.file_name, p.file_modified, p.line_count, coalesce(s.data_rows, 0) AS data_rows,
       coalesce(s.error_rows, 0) AS error_rows, {_hour_text('s.lo')} AS min_bid_time, {_hour_text('s.hi')} AS max_bid_time
FROM per_file p LEFT JOIN per_scan s USING (file_name)"""

def _quarantine_sql() -> str:
    bad = " OR ".join(
        rf"coalesce({_field(i)} <> '' AND NOT regexp_full_match({_trim(_field(i))}, '[+-]?(\d+\.?\d*|\.\d+|NaN|Infinity)'), false)"
        for i in range(3, 18)
    )
    date = f"replace(f[2], '\"', '')"
    return f"""WITH {_LINES},
q AS (
  SELECT file_name, line_no,
    CASE WHEN line = '' THEN 'blank'
         WHEN f[1] = 'motelId' THEN 'header'
         WHEN f[1] = '' THEN 'no_motel'
         WHEN {_hour(date)} IS NULL THEN 'bad_date'
         WHEN len(f) < 18 AND NOT coalesce(contains(f[3], 'ERROR'), false) THEN 'short'
         WHEN len(f) > 18 THEN 'long'
         WHEN {bad} THEN 'bad_number'
    END AS reason
  FROM fl
)
SELECT file_name, line_no, reason FROM q WHERE reason IS NOT NULL"""


BID_LINE_QUARANTINE_SQL = _quarantine_sql()

BID_FILES_JOB_SQL = f"""WITH {_SCAN},{_rate_ctes()},{_MOTELS},
hb AS (
  SELECT file_name, line_no, motelId, {_hour('bidDate')} AS bid_ts, US, CA, MX FROM scan
  WHERE HU IS NOT NULL AND NOT contains(HU, 'ERROR')
),
hbv AS (SELECT * FROM hb WHERE bid_ts IS NOT NULL),
long AS (
  SELECT file_name, line_no, motelId, bid_ts, 'US' AS losa, US AS p FROM hbv
  UNION ALL SELECT file_name, line_no, motelId, bid_ts, 'CA', CA FROM hbv
  UNION ALL SELECT file_name, line_no, motelId, bid_ts, 'MX', MX FROM hbv
)
SELECT l.file_name, l.line_no, l.motelId, m.motelName, {_hour_text('l.bid_ts')} AS bid_time, l.losa,
       CAST(round_even(CAST(l.p AS DECIMAL(18,6)) * u.rate, 3) AS DECIMAL(29,3)) AS price_eur
FROM long l JOIN usable u USING (bid_ts) JOIN motel_dim m ON l.motelId = m.motelId
WHERE {_valid('l.p')}"""

STREAM_HOURLY_ERROR_COUNTS_SQL = f"""WITH {_SCAN}
SELECT bidDate, HU, count(*) AS error_count FROM scan WHERE contains(HU, 'ERROR') GROUP BY bidDate, HU"""

RESENT_FILES_SQL = """
WITH files AS (
  SELECT file_name, max(file_modified) AS file_modified, count(*) AS line_count FROM bid_file_lines GROUP BY file_name
),
pairs AS (
  SELECT a.file_name, b.file_name AS other, a.line_count
  FROM files a JOIN files b ON a.line_count = b.line_count AND a.file_name <> b.file_name
),
same AS (
  SELECT p.file_name, p.other, p.line_count
  FROM pairs p
  WHERE NOT EXISTS (
    SELECT 1 FROM bid_file_lines x
    LEFT JOIN bid_file_lines y ON y.file_name = p.other AND y.line_no = x.line_no AND y.value IS NOT DISTINCT FROM x.value
    WHERE x.file_name = p.file_name AND y.file_name IS NULL
  )
),
groups AS (
  SELECT s.file_name, min(struct_pack(m := f.file_modified, n := f.file_name)) AS first
  FROM (SELECT file_name, other FROM same UNION ALL SELECT file_name, file_name FROM same) s
  JOIN files f ON f.file_name = s.other GROUP BY s.file_name
)
SELECT g.file_name, g.first.n AS original_file_name, f.line_count
FROM groups g JOIN files f USING (file_name) WHERE g.file_name <> g.first.n"""

EUR_BIDS_DAILY_FOLDERS_SQL = f"""SELECT *, substr(bid_time, 1, 10) AS bid_day FROM ({EUR_BIDS_SQL})"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "eur_bids": EUR_BIDS_SQL,
        "eur_bids_keep_null_marker": EUR_BIDS_KEEP_NULL_MARKER_SQL,
        "eur_bids_keep_unrated": EUR_BIDS_KEEP_UNRATED_SQL,
        "eur_bids_scaled_factor": EUR_BIDS_SCALED_FACTOR_SQL,
        "bids_in_currency": BIDS_IN_CURRENCY_SQL,
        "wide_eur_bids": WIDE_EUR_BIDS_SQL,
        "market_price_spread": MARKET_PRICE_SPREAD_SQL,
        "asof_eur_bids": ASOF_EUR_BIDS_SQL,
        "asof_rate_age_profile": ASOF_RATE_AGE_PROFILE_SQL,
        "bids_without_rate": BIDS_WITHOUT_RATE_SQL,
        "invalid_price_report": INVALID_PRICE_REPORT_SQL,
        "price_triple_counts": PRICE_TRIPLE_COUNTS_SQL,
        "price_triple_rate_counts": PRICE_TRIPLE_RATE_COUNTS_SQL,
        "typed_bid_items": TYPED_BID_ITEMS_SQL,
        "typed_error_items": TYPED_ERROR_ITEMS_SQL,
        "enriched_bids": ENRICHED_BIDS_SQL,
        "enriched_bids_keep_unknown": ENRICHED_BIDS_KEEP_UNKNOWN_SQL,
        "bids_unknown_motel": BIDS_UNKNOWN_MOTEL_SQL,
        "motels_without_bids": MOTELS_WITHOUT_BIDS_SQL,
        "motel_market_coverage": MOTEL_MARKET_COVERAGE_SQL,
        "motel_table": MOTEL_TABLE_SQL,
        "erroneous_counts": ERRONEOUS_COUNTS_SQL,
        "error_counts_csv_with_header": ERRONEOUS_COUNTS_SQL,
        "motel_error_counts_sql": MOTEL_ERROR_COUNTS_SQL,
        "daily_error_counts": DAILY_ERROR_COUNTS_SQL,
        "hourly_error_rate": HOURLY_ERROR_RATE_SQL,
        "bid_row_balance": BID_ROW_BALANCE_SQL,
        "bid_date_normalization": BID_DATE_NORMALIZATION_SQL,
        "error_message_catalog": ERROR_MESSAGE_CATALOG_SQL,
        "motel_error_share": MOTEL_ERROR_SHARE_SQL,
        "top_error_motels": TOP_ERROR_MOTELS_SQL,
        "top_motels_by_bids": TOP_MOTELS_BY_BIDS_SQL,
        "duplicate_bid_rows": DUPLICATE_BID_ROWS_SQL,
        "bid_error_flags": BID_ERROR_FLAGS_SQL,
        "eur_rate_table": EUR_RATE_TABLE_SQL,
        "eur_rate_hourly_change": EUR_RATE_HOURLY_CHANGE_SQL,
        "rate_gaps": RATE_GAPS_SQL,
        "rate_conflicts": RATE_CONFLICTS_SQL,
        "rate_report": RATE_REPORT_SQL,
        "rate_report_preview": RATE_REPORT_PREVIEW_SQL,
        "rate_line_mapping": RATE_LINE_MAPPING_SQL,
        "cheapest_bid_per_motel_hour": CHEAPEST_BID_PER_MOTEL_HOUR_SQL,
        "top3_cheapest_motels_per_hour_market": TOP3_CHEAPEST_MOTELS_PER_HOUR_MARKET_SQL,
        "hourly_market_price_stats": HOURLY_MARKET_PRICE_STATS_SQL,
        "daily_motel_market_prices": DAILY_MOTEL_MARKET_PRICES_SQL,
        "cheapest_motel_per_country_day": CHEAPEST_MOTEL_PER_COUNTRY_DAY_SQL,
        "motel_price_changes": MOTEL_PRICE_CHANGES_SQL,
        "motel_price_volatility": MOTEL_PRICE_VOLATILITY_SQL,
        "motel_recommendation": MOTEL_RECOMMENDATION_SQL,
        "motel_bids_job": ENRICHED_BIDS_SQL,
        "bid_lines_scan": BID_LINES_SCAN_SQL,
        "incremental_file_load": BID_LINES_SCAN_SQL,
        "bid_line_quarantine": BID_LINE_QUARANTINE_SQL,
        "file_ingest_audit": FILE_INGEST_AUDIT_SQL,
        "lateness_profile": LATENESS_PROFILE_SQL,
        "resent_files": RESENT_FILES_SQL,
        "bid_files_job": BID_FILES_JOB_SQL,
        "stream_bid_files_enriched": BID_FILES_JOB_SQL,
        "stream_hourly_error_counts": STREAM_HOURLY_ERROR_COUNTS_SQL,
        "stream_eur_bids": EUR_BIDS_SQL,
        "eur_bids_daily_folders": EUR_BIDS_DAILY_FOLDERS_SQL,
    }
