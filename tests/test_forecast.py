"""The price forecast on held-out days, and premiums against a full least-squares fit."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

import plain
from bidflow.operators.market import WEEKDAYS, motel_price_forecast
from bidflow.operators.premiums import price_premiums
from bidflow.operators.pricing import converted_bids
from bidflow.sources.tables import Tables
from support import data_dir

CONVERTED = "motelId string, bid_hour long, losa string, price_eur decimal(29,3)"
DAY = 16_804 * 24  # 2016-01-04, a Monday


@pytest.mark.parametrize("dearer, share", [(1.0, 1.0), (1.1, 0.9)])
def test_forecast_beats_each_motels_mean(spark, dearer, share):
    t = Tables(spark, data_dir("sf0.01"))
    day = F.floor(F.col("bid_hour") / 24)
    # Made dearer on two weekdays for the test.
    price = F.when(F.pmod(day, F.lit(7)).isin(1, 2), F.col("price_eur") * dearer).otherwise(F.col("price_eur"))
    bids = converted_bids(t.bid_feed, t.exchange_rates).where("motelId is not null")
    bids = bids.select("motelId", "bid_hour", "losa", price.cast("decimal(29,3)").alias("price_eur")).cache()
    last = bids.agg(F.max(day)).first()[0]
    forecast = {(r.motelId, r.losa, r.forecast_day): r.forecast_eur for r in motel_price_forecast(bids.where(day <= last - 7)).collect()}
    assert all(math.isfinite(p) for p in forecast.values())
    earlier, held_out = defaultdict(list), defaultdict(list)
    for r in bids.collect():
        on = r.bid_hour // 24
        key = (r.motelId, r.losa, str(date(1970, 1, 1) + timedelta(on)))
        (earlier[key[:2]] if on <= last - 7 else held_out[key]).append(float(r.price_eur))
    judged = [key for key in held_out if key in forecast]
    ours = median(abs(forecast[key] - mean(held_out[key])) for key in judged)
    means = median(abs(mean(earlier[key[:2]]) - mean(held_out[key])) for key in judged)
    assert len(judged) > 1000 and ours <= share * means


def test_forecast_of_odd_motels(spark):
    rows = [("a", DAY, "US", 10), ("a", DAY + 24, "US", 10), ("a", DAY, "CA", -3), ("b", DAY + 30, "US", 0), (None, DAY + 99, "US", 5)]
    df = spark.createDataFrame(rows, "motelId string, bid_hour long, losa string, p int").selectExpr("motelId", "bid_hour", "losa", "cast(p as decimal(29,3)) price_eur")
    got = {(r.motelId, r.losa, r.forecast_day): r.forecast_eur for r in motel_price_forecast(df).collect()}
    days = [f"2016-01-{d:02d}" for d in range(6, 13)]
    assert got == {(m, losa, d): pytest.approx(p) for m, losa, p in (("a", "US", 10), ("a", "CA", -3), ("b", "US", 0)) for d in days}
    assert motel_price_forecast(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_premiums_match_a_full_fit(spark, folder):
    bids = [b for b in plain.eur_bids(plain.rows(data_dir(folder), "bid_feed"), plain.rows(data_dir(folder), "exchange_rates")) if b["motelId"] is not None and b["eur"] > 0]
    levels = [*sorted({b["motelId"] for b in bids}), *plain.MARKETS, *WEEKDAYS]
    place, x = {level: i for i, level in enumerate(levels)}, np.zeros((len(bids), len(levels)))
    for i, b in enumerate(bids):
        x[i, [place[b["motelId"]], place[b["losa"]], place[WEEKDAYS[b["at"].weekday()]]]] = 1
    terms = np.linalg.lstsq(x, np.log([float(b["eur"]) for b in bids]), rcond=None)[0]
    t = Tables(spark, data_dir(folder))
    got = {(r.factor, r.level): (r.premium, r.bid_count) for r in price_premiums(converted_bids(t.bid_feed, t.exchange_rates)).collect()}
    expected = {}
    for factor, names in (("losa", plain.MARKETS), ("weekday", WEEKDAYS)):
        expected |= {(factor, name): (math.exp(terms[place[name]] - terms[place[names[0]]]), x[:, place[name]].sum()) for name in names}
    assert got == {key: pytest.approx(value, rel=1e-6) for key, value in expected.items()}


def test_premiums_that_bids_do_not_determine(spark):
    # Market CA has a motel of its own; Tuesday and Monday meet in motel a only.
    rows = [("a", DAY, "US", 10), ("a", DAY + 24, "US", 20), ("b", DAY + 24, "CA", 7), ("b", DAY + 48, "CA", 7)]
    df = spark.createDataFrame(rows, "motelId string, bid_hour long, losa string, p int").selectExpr("motelId", "bid_hour", "losa", "cast(p as decimal(29,3)) price_eur")
    got = {r.level: r.premium for r in price_premiums(df).collect()}
    assert got == {"US": 1, "CA": None, "Monday": 1, "Tuesday": pytest.approx(2), "Wednesday": pytest.approx(2)}
    assert price_premiums(df.limit(0)).count() == 0
