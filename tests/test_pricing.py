"""Conversion variants on made-up bids and rates: as-of lookups, quarantines, wide rows and spreads."""

from __future__ import annotations

from decimal import Decimal

import pytest

from bidflow.operators import pricing
from bidflow.schemas import BID_SCHEMA

NAN = float("nan")


def _bid(motel, date, hu="1.00", us=None, ca=None, mx=None):
    row = [motel, date, hu] + [None] * 15
    row[5], row[8], row[6] = us, ca, mx  # US, CA and MX sit at positions 5, 8 and 6
    return tuple(row)


@pytest.fixture()
def bids(spark):
    # Made-up bids: before the first rate, on rated hours, in a gap, in a conflict hour and after the last rate.
    rows = [
        _bid("a", "00-01-01-2016", us=1.0),
        _bid("a", "01-01-01-2016", us=2.0, ca=1.5, mx=NAN),
        _bid("b", "02-01-01-2016", us=3.0, ca=float("inf")),
        _bid("b", "03-01-01-2016", ca=4.0, mx=4.0),
        _bid("c", "05-01-01-2016", us=1e12, mx=2.0),
        _bid("c", "05-01-01-2016", hu="ERROR_NO_BIDS", us=9.0),
        _bid(None, "01-01-01-2016", mx=-2.0),
    ]
    return spark.createDataFrame(rows, BID_SCHEMA)


@pytest.fixture()
def rates(spark):
    rows = [
        ("01-01-01-2016", "Euro", "EUR", "0.5"),
        ("03-01-01-2016", "Euro", "EUR", "0.8"),
        ("03-01-01-2016", "Euro", "EUR", "0.9"),
        ("04-01-01-2016", "Euro", "EUR", "0.25"),
    ]
    return spark.createDataFrame(rows, "ValidFrom string, CurrencyName string, CurrencyCode string, ExchangeRate string")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_exact_hour_conversion(bids, rates):
    got = _sorted(pricing.eur_bids(bids, rates))
    assert got == _sorted_rows([
        ("a", "2016-01-01 01:00", "US", Decimal("1.000")),
        ("a", "2016-01-01 01:00", "CA", Decimal("0.750")),
        (None, "2016-01-01 01:00", "MX", Decimal("-1.000")),
    ])


def _sorted_rows(rows):
    return sorted(rows, key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_asof_takes_latest_usable_hour(bids, rates):
    got = _sorted(pricing.asof_eur_bids(bids, rates))
    assert got == _sorted_rows([
        ("a", "2016-01-01 01:00", "US", Decimal("1.000"), "2016-01-01 01:00"),
        ("a", "2016-01-01 01:00", "CA", Decimal("0.750"), "2016-01-01 01:00"),
        (None, "2016-01-01 01:00", "MX", Decimal("-1.000"), "2016-01-01 01:00"),
        ("b", "2016-01-01 02:00", "US", Decimal("1.500"), "2016-01-01 01:00"),
        ("b", "2016-01-01 03:00", "CA", Decimal("2.000"), "2016-01-01 01:00"),
        ("b", "2016-01-01 03:00", "MX", Decimal("2.000"), "2016-01-01 01:00"),
        ("c", "2016-01-01 05:00", "MX", Decimal("0.500"), "2016-01-01 04:00"),
    ])


def test_bids_without_rate_name_the_reason(bids, rates):
    got = _sorted(pricing.bids_without_rate(bids, rates))
    assert got == _sorted_rows([
        ("a", "2016-01-01 00:00", "US", 1.0, "missing"),
        ("b", "2016-01-01 02:00", "US", 3.0, "missing"),
        ("b", "2016-01-01 03:00", "CA", 4.0, "conflict"),
        ("b", "2016-01-01 03:00", "MX", 4.0, "conflict"),
        ("c", "2016-01-01 05:00", "MX", 2.0, "missing"),
    ])


def test_wide_rows_and_spread(bids, rates):
    wide = _sorted(pricing.wide_eur_bids(bids, rates))
    assert wide == _sorted_rows([
        ("a", "2016-01-01 01:00", Decimal("1.000"), Decimal("0.750"), None),
        (None, "2016-01-01 01:00", None, None, Decimal("-1.000")),
    ])
    spread = [tuple(r) for r in pricing.market_price_spread(bids, rates).collect()]
    assert spread == [("a", "2016-01-01 01:00", "CA", Decimal("0.250"), 2)]


def test_scaled_factor_and_invalid_prices(bids, rates):
    scaled = _sorted(pricing.eur_bids(bids, rates, factor=1.025))
    assert [r[3] for r in scaled] == [Decimal("-1.025"), Decimal("0.769"), Decimal("1.025")]
    reasons = sorted(tuple(r) for r in pricing.invalid_price_report(bids).collect())
    assert ("CA", "infinite", 1) in reasons and ("MX", "not_a_number", 1) in reasons and ("US", "too_large", 1) in reasons


def test_asof_rate_ages(bids, rates):
    got = sorted(tuple(r) for r in pricing.asof_rate_age_profile(bids, rates).collect())
    assert got == [(0, 3), (1, 2), (2, 2)]
