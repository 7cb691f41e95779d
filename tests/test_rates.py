"""Rate operators on made-up rate lines with every kind of dirt the rate file can carry."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bidflow.operators import rates

# Made-up rate lines: a clean hour, the same rate in other text, a repeated
# line, a conflict, junk and NULL rates, a padded rate, a bad date, another
# currency, a lower-case code and a gap of two hours.
LINES = [
    ("00-01-01-2016", "Euro", "EUR", "0.9045"),
    ("1-1-1-2016", "Euro", "EUR", "0.90450"),
    ("01-01-01-2016", "Euro", "EUR", "0.9045"),
    ("02-01-01-2016", "Euro", "EUR", "0.91"),
    ("02-01-01-2016", "Euro", "EUR", "0.92"),
    ("03-01-01-2016", "Euro", "EUR", "n/a"),
    ("03-01-01-2016", None, "EUR", None),
    ("04-01-01-2016", "Euro", "EUR", " 0.93 "),
    ("24-01-01-2016", "Euro", "EUR", "0.99"),
    ("05-01-01-2016", "Pound Sterling", "GBP", "0.68"),
    ("05-01-01-2016", "Euro", "eur", "0.95"),
    ("07-01-01-2016", "Euro", "EUR", "0.94"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "ValidFrom string, CurrencyName string, CurrencyCode string, ExchangeRate string")


def test_rate_table_keeps_single_valued_hours(lines):
    got = sorted(tuple(r) for r in rates.rate_table(lines).collect())
    assert got == [
        ("2016-01-01 00:00", Decimal("0.904500")),
        ("2016-01-01 01:00", Decimal("0.904500")),
        ("2016-01-01 04:00", Decimal("0.930000")),
        ("2016-01-01 07:00", Decimal("0.940000")),
    ]


def test_conflicts_and_gaps(lines):
    conflicts = [tuple(r) for r in rates.rate_conflicts(lines).collect()]
    assert conflicts == [("EUR", "2016-01-01 02:00", 2, Decimal("0.910000"), Decimal("0.920000"))]
    gaps = sorted(tuple(r) for r in rates.rate_gaps(lines.sparkSession, lines).collect())
    assert gaps == [
        ("2016-01-01 02:00", "conflict"),
        ("2016-01-01 03:00", "missing"),
        ("2016-01-01 05:00", "missing"),
        ("2016-01-01 06:00", "missing"),
    ]


def test_hourly_change_links_usable_hours(lines):
    got = sorted(tuple(r) for r in rates.rate_hourly_change(lines).collect())
    assert got == [
        ("2016-01-01 00:00", Decimal("0.904500"), None, None, None),
        ("2016-01-01 01:00", Decimal("0.904500"), "2016-01-01 00:00", Decimal("0.904500"), Decimal("0.000000")),
        ("2016-01-01 04:00", Decimal("0.930000"), "2016-01-01 01:00", Decimal("0.904500"), Decimal("0.025500")),
        ("2016-01-01 07:00", Decimal("0.940000"), "2016-01-01 04:00", Decimal("0.930000"), Decimal("0.010000")),
    ]


def test_rate_report_lines_stay_apart_and_junk_is_null(lines):
    report = {(r.ValidFrom, r.CurrencyCode, r.ExchangeRate): r.usd_convertion for r in rates.rate_report(lines).collect()}
    assert len(report) == len({(v, c, x, n) for v, n, c, x in LINES})
    assert report[("00-01-01-2016", "EUR", "0.9045")] == 0.927
    assert report[("1-1-1-2016", "EUR", "0.90450")] == 0.927
    assert report[("03-01-01-2016", "EUR", "n/a")] is None
    assert report[("04-01-01-2016", "EUR", " 0.93 ")] == 0.953


def test_other_currency_mapping(lines):
    got = [tuple(r) for r in rates.usable_rates(lines, "GBP").select("bid_time", "rate").collect()]
    assert got == [("2016-01-01 05:00", Decimal("0.680000"))]
    assert rates.usable_rates(lines, "eur").count() == 1
    assert rates.rate_line_mapping(lines).where(F.col("scaled_rate").isNull()).count() == 2


def test_rates_are_compared_before_they_are_rounded(spark):
    lines = [("1-1-1-2016", "0.9045001"), ("1-1-1-2016", "0.9045004"), ("2-1-1-2016", "5000000000000"), ("2-1-1-2016", "0.9"), ("3-1-1-2016", "0.9045001")]
    df = spark.createDataFrame([(at, "Euro", "EUR", rate) for at, rate in lines], list(rates.RATE_COLUMNS))
    assert [tuple(r) for r in rates.rate_table(df).collect()] == [("2016-01-01 03:00", Decimal("0.904500"))]
    assert {r.bid_time: r.value_count for r in rates.rate_conflicts(df).collect()} == {"2016-01-01 01:00": 2, "2016-01-01 02:00": 2}
