"""Column functions: hour parsing and formatting, prices, rates and rounding."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bidflow.functions import (
    convert_date,
    convert_price,
    error_flag,
    is_error,
    is_priced,
    is_valid_price,
    parse_double_text,
    parse_price_text,
    parse_rate,
    price_reason,
    strict_convert_date,
)
from bidflow.functions.numbers import factor_literal

DATE_CASES = [
    ("06-05-02-2016", "2016-02-05 06:00"),
    ("6-5-2-2016", "2016-02-05 06:00"),
    ("23-29-02-2016", "2016-02-29 23:00"),
    ("0-1-1-2016", "2016-01-01 00:00"),
    ("02-13-03-2016", "2016-03-13 02:00"),
    ("24-05-02-2016", None),
    ("06-30-02-2016", None),
    ("06-29-02-2015", None),
    ("06-05-02-16", None),
    ("06-05-13-2016", None),
    ("06-00-02-2016", None),
    (" 6-5-2-2016", None),
    ("6-5-2-2016 ", None),
    ("6-5-2-2016\n", None),
    ("006-5-2-2016", None),
    ("06/05/02/2016", None),
    ("junk", None),
    ("", None),
    (None, None),
]


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_convert_date_cases(spark):
    df = _one_column(spark, [c[0] for c in DATE_CASES])
    got = [r[0] for r in df.select(convert_date("v")).collect()]
    assert got == [c[1] for c in DATE_CASES]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata", "Europe/Berlin"])
def test_hours_do_not_depend_on_the_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = _one_column(spark, ["02-13-03-2016", "02-27-03-2016", "01-06-11-2016"])
        got = [r[0] for r in df.select(convert_date("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2016-03-13 02:00", "2016-03-27 02:00", "2016-11-06 01:00"]


def test_strict_conversion_raises_on_bad_dates(spark):
    good = _one_column(spark, ["6-5-2-2016", None]).select(strict_convert_date("v")).collect()
    assert [r[0] for r in good] == ["2016-02-05 06:00", None]
    with pytest.raises(PySparkException):
        _one_column(spark, ["24-05-02-2016"]).select(strict_convert_date("v")).collect()


def test_price_text_parsing(spark):
    cases = [
        ("1.50", 1.5), (" 2.50 ", 2.5), ("107", 107.0), ("+3", 3.0), ("-0.5", -0.5), (".5", 0.5), ("1.", 1.0),
        ("NaN", "nan"), ("-Infinity", float("-inf")), ("Infinity", float("inf")),
        ("1e3", None), ("1,5", None), ("abc", None), ("n/a", None), ("", None), (None, None), ("1.2.3", None),
    ]
    got = [r[0] for r in _one_column(spark, [c[0] for c in cases]).select(parse_price_text("v")).collect()]
    for (text, want), value in zip(cases, got):
        if want == "nan":
            assert value != value, text
        else:
            assert value == want, text
    assert _one_column(spark, ["1e3"]).select(parse_double_text("v")).first()[0] == 1000.0


def test_rate_parsing_keeps_finite_decimals_only(spark):
    cases = [("0.9045", Decimal("0.904500")), (" 0.90450", Decimal("0.904500")), ("17.72", Decimal("17.720000")),
             ("n/a", None), ("#N/A", None), ("-", None), ("NaN", None), ("Infinity", None), (None, None), ("", None)]
    got = [r[0] for r in _one_column(spark, [c[0] for c in cases]).select(parse_rate("v")).collect()]
    assert got == [c[1] for c in cases]


def test_valid_prices_and_reasons(spark):
    values = [1.0, 0.0, -2.5, 999999999999.99, 1e12, -1e12, float("nan"), float("inf"), float("-inf"), None]
    rows = _one_column(spark, values, "double").select(is_valid_price("v"), price_reason("v")).collect()
    assert [r[0] for r in rows] == [True, True, True, True, False, False, False, False, False, False]
    assert [r[1] for r in rows] == [None, None, None, None, "too_large", "too_large", "not_a_number", "infinite", "infinite", "missing"]


def test_conversion_rounds_half_to_even_exactly(spark):
    # Ties that doubles would round the other way: 1.15 * 0.85 = 0.9775 exactly.
    cases = [(1.50, "0.803", "1.204"), (1.01, "0.850", "0.858"), (1.15, "0.850", "0.978"), (2.07, "0.803", "1.662"),
             (0.87, "0.803", "0.699"), (2.00, "0.940", "1.880"), (-1.15, "0.850", "-0.978"), (0.0, "0.9", "0.000")]
    df = spark.createDataFrame([(p, r) for p, r, _ in cases], "p double, r string")
    got = df.select(convert_price("p", F.col("r").cast("decimal(18,6)")).alias("x")).collect()
    assert [str(r[0]) for r in got] == [c[2] for c in cases]
    assert df.schema is not None and df.select(convert_price("p", F.col("r").cast("decimal(18,6)"))).schema[0].dataType.simpleString() == "decimal(29,3)"


def test_conversion_with_factor_rounds_once(spark):
    # 2.00 * 0.5 * 1.025 = 1.025 exactly: a tie at the third place after one rounding only.
    df = spark.createDataFrame([(2.0, "0.5"), (1.0, "0.9045")], "p double, r string")
    got = df.select(convert_price("p", F.col("r").cast("decimal(18,6)"), 1.025)).collect()
    assert [str(r[0]) for r in got] == ["1.025", "0.927"]


def test_conversion_with_factor_cuts_nothing(spark):
    rng = random.Random(3)
    cases = [("31951.197561", "0.900001")]
    cases += [(f"{rng.choice(['', '-'])}{rng.randint(0, 10**rng.randint(1, 8))}.{rng.randint(0, 99):02d}", f"{rng.randint(0, 2)}.{rng.randint(0, 10**6 - 1):06d}") for _ in range(300)]
    df = spark.createDataFrame(cases, "p string, r string")
    got = df.select(convert_price(F.col("p").cast("double"), F.col("r").cast("decimal(18,6)"), 1.025)).collect()
    assert got[0][0] == Decimal("29475.013")
    exact = [(Decimal(p) * Decimal(r) * Decimal("1.025")).quantize(Decimal("0.001"), ROUND_HALF_EVEN) for p, r in cases]
    assert [r[0] for r in got] == exact


def test_factor_literal_is_narrow(spark):
    df = spark.range(1).select(factor_literal(1.025).alias("a"), factor_literal(10).alias("b"), factor_literal(0.5).alias("c"))
    assert [f.dataType.simpleString() for f in df.schema] == ["decimal(4,3)", "decimal(2,0)", "decimal(1,1)"]


def test_error_markers(spark):
    values = ["ERROR_NO_BIDS", " ERROR_NO_BIDS", "UPSTREAM_ERROR;retry=1", "error", "Error_Timeout", "1.50", "NaN", None]
    rows = _one_column(spark, values).select(is_error("v"), error_flag("v"), is_priced("v"), is_priced("v", keep_null_marker=True)).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False, False, None]
    assert [r[1] for r in rows] == [True, True, True, False, False, False, False, False]
    assert [r[2] for r in rows] == [False, False, False, True, True, True, True, False]
    assert [r[3] for r in rows] == [False, False, False, True, True, True, True, True]
