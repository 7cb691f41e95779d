"""Tie rules of the price analytics, on made-up converted bids."""

from __future__ import annotations

from decimal import Decimal

import pytest

from bidflow.operators import analytics

H = 16_801 * 24  # 2016-01-01 00:00 as hours since the epoch


def _converted(spark, rows):
    data = [(m, H + h, lo, Decimal(p)) for m, h, lo, p in rows]
    return spark.createDataFrame(data, "motelId string, bid_hour long, losa string, price_eur decimal(29,3)")


@pytest.fixture()
def motels(spark):
    # Made-up motel list: two countries, one motel without a country, one listed twice.
    rows = [("m1", "One", "US"), ("m2", "Two", "US"), ("m3", "Three", "DE"), ("m4", "Four", None), ("m1", "One", "US")]
    return spark.createDataFrame(rows, "motelId string, motelName string, country string")


def test_cheapest_market_ties_go_to_us_then_ca(spark):
    conv = _converted(spark, [
        ("m1", 0, "MX", "5.000"), ("m1", 0, "CA", "5.000"), ("m1", 0, "US", "6.000"),
        ("m1", 1, "MX", "4.000"), ("m1", 1, "US", "4.000"), ("m1", 1, "US", "4.000"),
        ("m2", 0, "CA", "-1.000"),
    ])
    got = sorted(tuple(r) for r in analytics.cheapest_bid_per_motel_hour(conv).collect())
    assert got == [
        ("m1", "2016-01-01 00:00", "CA", Decimal("5.000")),
        ("m1", "2016-01-01 01:00", "US", Decimal("4.000")),
        ("m2", "2016-01-01 00:00", "CA", Decimal("-1.000")),
    ]


def test_top_motels_rank_by_least_price_then_id(spark, motels):
    conv = _converted(spark, [
        ("m2", 0, "US", "3.000"), ("m2", 0, "US", "9.000"), ("m1", 0, "US", "3.000"),
        ("m3", 0, "US", "2.000"), ("m4", 0, "US", "8.000"), ("zz", 0, "US", "1.000"),
    ])
    got = [tuple(r) for r in analytics.top_cheapest_motels(conv, motels, k=3).orderBy("rank").collect()]
    assert got == [
        ("2016-01-01 00:00", "US", 1, "m3", "Three", Decimal("2.000")),
        ("2016-01-01 00:00", "US", 2, "m1", "One", Decimal("3.000")),
        ("2016-01-01 00:00", "US", 3, "m2", "Two", Decimal("3.000")),
    ]


def test_cheapest_motel_per_country_day_ties(spark, motels):
    conv = _converted(spark, [
        ("m2", 3, "US", "7.000"), ("m1", 5, "MX", "7.000"), ("m1", 4, "MX", "7.000"), ("m1", 2, "CA", "9.000"),
        ("m3", 1, "CA", "8.000"), ("m3", 1, "US", "8.000"), ("m4", 0, "US", "1.000"), ("m1", 30, "US", "6.000"),
    ])
    got = sorted(tuple(r) for r in analytics.cheapest_motel_per_country_day(conv, motels).collect())
    assert got == [
        ("DE", "2016-01-01", "m3", "Three", "2016-01-01 01:00", "US", Decimal("8.000")),
        ("US", "2016-01-01", "m1", "One", "2016-01-01 04:00", "MX", Decimal("7.000")),
        ("US", "2016-01-02", "m1", "One", "2016-01-02 06:00", "US", Decimal("6.000")),
    ]


def test_price_changes_collapse_repeats(spark):
    conv = _converted(spark, [
        ("m1", 0, "US", "5.000"), ("m1", 0, "US", "4.000"), ("m1", 0, "US", "4.000"),
        ("m1", 3, "US", "4.500"), ("m1", 3, "CA", "2.000"), (None, 3, "CA", "1.000"),
    ])
    got = sorted(tuple(r) for r in analytics.motel_price_changes(conv).collect())
    assert got == [
        ("m1", "CA", "2016-01-01 03:00", Decimal("2.000"), None, None, None),
        ("m1", "US", "2016-01-01 00:00", Decimal("4.000"), None, None, None),
        ("m1", "US", "2016-01-01 03:00", Decimal("4.500"), "2016-01-01 00:00", Decimal("4.000"), Decimal("0.500")),
    ]


def test_recommendation_ranks_by_average_with_enough_bids(spark, motels):
    rows = []
    rows += [("m1", h, "US", "10.000") for h in range(10)]
    rows += [("m2", h, "US", "9.000" if h % 2 else "11.000") for h in range(12)]
    rows += [("m3", h, "US", "5.000") for h in range(9)]
    rows += [("m4", h, "US", "1.000") for h in range(20)]
    conv = _converted(spark, rows)
    got = [tuple(r) for r in analytics.motel_recommendation(conv, motels, k=5, min_bids=10).orderBy("country", "rank").collect()]
    # m3 has too few bids, m4 has no country; m1 and m2 both average 10.000, and m2 has more bids.
    assert got == [
        ("US", "US", 1, "m2", "Two", 12, Decimal("10.000"), Decimal("9.000")),
        ("US", "US", 2, "m1", "One", 10, Decimal("10.000"), Decimal("10.000")),
    ]
