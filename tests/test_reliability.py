"""Outages, lost bids, late bids, stale rates, outliers and the price index, against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import median

import pytest

import plain
from bidflow.operators import market, reliability
from bidflow.operators.files import late_bid_corrections
from bidflow.operators.pricing import converted_bids
from bidflow.operators.rates import carried_rates, usable_rates
from bidflow.plans import analytics, cleaning, files
from bidflow.plans import reliability as queries
from bidflow.schemas import BID_SCHEMA, MOTEL_SCHEMA, RATE_SCHEMA
from support import data_dir, diff

FOLDERS = ["odd", "sf0.001"]


def _got(df):
    return [tuple(r) for r in df.collect()]


def _tables(folder):
    return [plain.rows(data_dir(folder), name) for name in ("bid_feed", "exchange_rates", "motels")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_provider_outages(spark, folder):
    hours = defaultdict(lambda: defaultdict(list))
    for row in _tables(folder)[0]:
        if row["motelId"] is not None and row["HU"] is not None and plain.hour(row["bidDate"]):
            hours[row["motelId"]][plain.hour(row["bidDate"])].append("ERROR" in row["HU"])
    expected = []
    for motel, by_hour in hours.items():
        run = []
        for at in [*sorted(by_hour), None]:
            if at and all(by_hour[at]):
                run.append(at)
            elif run:
                expected.append((motel, plain.text(run[0]), plain.text(run[-1]), len(run), sum(len(by_hour[h]) for h in run), plain.text(at)))
                run = []
    assert expected and not diff(expected, _got(queries.provider_outages(spark, data_dir(folder))))


@pytest.mark.parametrize("folder", FOLDERS)
def test_bid_reconciliation(spark, folder):
    bids, rates, motels = _tables(folder)
    usable, known, counts = plain.usable_rates(rates), {m["motelId"] for m in motels}, Counter()
    for row in bids:
        for m in plain.MARKETS:
            at = plain.hour(row["bidDate"])
            counts[m, (
                "null_marker" if row["HU"] is None else "error" if "ERROR" in row["HU"] else "bad_date" if at is None
                else "bad_price" if not plain.valid(row[m]) else "no_rate" if at not in usable
                else "unknown_motel" if row["motelId"] not in known else "delivered"
            )] += 1
    got = _got(queries.bid_reconciliation(spark, data_dir(folder)))
    assert not diff([(*key, n) for key, n in counts.items()], got)
    assert sum(n for _, _, n in got) == 3 * len(bids) and {o for _, o, _ in got} == set(reliability.OUTCOMES)


@pytest.mark.parametrize("folder", FOLDERS)
def test_failed_bid_alternatives(spark, folder):
    bids, rates, motels = _tables(folder)
    listed = {m["motelId"]: m for m in motels if m["country"] is not None}
    eur = plain.eur_bids(bids, rates)
    priced, best = {(b["motelId"], b["at"], b["losa"]) for b in eur}, {}
    for b in eur:
        if b["motelId"] in listed and b["eur"] > 0:
            key = (listed[b["motelId"]]["country"], b["at"], b["losa"])
            best[key] = min(best.get(key, (math.inf, "")), (b["eur"], b["motelId"]))
    failed = {(r["motelId"], plain.hour(r["bidDate"]), m) for r in bids for m in plain.MARKETS if r["motelId"] in listed and r["HU"] and "ERROR" in r["HU"]}
    expected = []
    for motel, at, losa in failed - priced:
        if (listed[motel]["country"], at, losa) in best:
            price, other = best[listed[motel]["country"], at, losa]
            expected.append((motel, plain.text(at), losa, other, listed[other]["motelName"], price))
    assert expected and not diff(expected, _got(queries.failed_bid_alternatives(spark, data_dir(folder))))


def test_alternatives_are_above_zero_and_not_the_failed_motel(spark):
    # Made-up bids: m2 and m3 tie, m4 asks nothing, m5 lies elsewhere, m1 has a price in one market only.
    row = lambda motel, hu, us=None, ca=None: (motel, "5-1-1-2016", hu, None, None, us, None, None, ca, *[None] * 9)
    bids = [row("m1", "ERROR"), row("m1", "ERROR"), row("m1", "1", ca=3.0), row("m3", "1", 4.0, 1.0), row("m2", "1", 4.0), row("m4", "1", 0.0), row("m4", "ERROR"), row("m5", "1", 1.0), row(None, "ERROR")]
    motels = [("m1", "One", "US"), ("m2", None, "US"), ("m2", None, "US"), ("m3", "Three", "US"), ("m4", "Four", "US"), ("m5", "Five", "DE")]
    bids, rates = spark.createDataFrame(bids, BID_SCHEMA), spark.createDataFrame([("5-1-1-2016", None, "EUR", "1")], RATE_SCHEMA)
    found = reliability.failed_bid_alternatives(bids, converted_bids(bids, rates), spark.createDataFrame(motels, MOTEL_SCHEMA))
    assert sorted((r.motelId, r.losa, r.alternative_id, r.alternative_name) for r in found.collect()) == [("m1", "US", "m2", None), ("m4", "CA", "m3", "Three")]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_late_bid_corrections(spark, folder):
    groups = defaultdict(list)
    for bid in filter(None, map(plain.parse_line, plain.rows(data_dir(folder), "bid_file_lines"))):
        if bid["motelId"] is not None and plain.is_priced(bid) and plain.hour(bid["bidDate"]):
            for m in filter(lambda m: plain.valid(bid[m]), plain.MARKETS):
                groups[bid["motelId"], plain.text(plain.hour(bid["bidDate"])), m].append(bid)
    expected = []
    for (motel, at, m), bids in groups.items():
        for bid in bids:
            earlier = [b[m] for b in bids if b["file_modified"] < bid["file_modified"]]
            if earlier:
                expected.append((bid["file_name"], bid["line_no"], m, motel, at, bid[m], min(earlier), bid[m] < min(earlier)))
    assert expected and not diff(expected, _got(files.late_bid_corrections(spark, data_dir(folder))))


def test_bids_of_one_landing_are_not_late_for_each_other(spark):
    # Made-up lines: two files land together, a third one later, with a repeated line.
    row = lambda name, day, no, us: (name, no, datetime(2016, 1, day), "m", "5-1-1-2016", "1", us, None, None)
    rows = [row("a", 2, 1, 5.0), row("b", 2, 1, 4.0), row("c", 3, 1, 4.0), row("c", 3, 2, 3.0), row("c", 3, 3, 3.0), row("d", 4, 1, 3.5), row("d", 4, 2, None)]
    parsed = spark.createDataFrame(rows, "file_name string, line_no long, file_modified timestamp_ntz, motelId string, bidDate string, HU string, US double, CA double, MX double")
    got = sorted((r.file_name, r.line_no, r.earlier_usd, r.changes_cheapest) for r in late_bid_corrections(parsed).collect())
    assert got == [("c", 1, 4.0, False), ("c", 2, 4.0, True), ("c", 3, 4.0, True), ("d", 1, 3.0, False)]
    assert late_bid_corrections(parsed.limit(0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_rate_staleness(spark, folder):
    bids, rates, _ = _tables(folder)
    usable, expected = plain.usable_rates(rates), []
    for row in bids:
        at = plain.hour(row["bidDate"])
        if plain.is_priced(row) and at:
            newest = max((h for h in usable if h <= at), default=None)
            age = newest and (at - newest) // plain.HOUR
            for m in filter(lambda m: plain.valid(row[m]), plain.MARKETS):
                fresh = age is not None and age <= 1
                expected.append((row["motelId"], plain.text(at), m, plain.text(newest), age, fresh, plain.convert(row[m], usable[newest]) if fresh else None))
    assert not diff(expected, _got(cleaning.rate_staleness(spark, data_dir(folder))))
    assert {e[5] for e in expected} == {True, False}


def test_rates_are_carried_over_blocks(spark, monkeypatch):
    monkeypatch.setattr("bidflow.operators.rates.BLOCK_HOURS", 5)
    start = datetime(2016, 1, 1)
    hours = [0, 1, 4, 5, 19, 20, 47]
    rates = [(f"{at.hour}-{at.day}-{at.month}-{at.year}", None, "EUR", str(h + 1)) for h in hours for at in [start + timedelta(hours=h)]]
    first = 16_801 * 24
    got = {r.bid_hour - first: (r.rate_hour - first, int(r.rate)) for r in carried_rates(usable_rates(spark.createDataFrame(rates, RATE_SCHEMA))).collect()}
    newest = {h: max(x for x in hours if x <= h) for h in range(48)}
    assert got == {h: (at, at + 1) for h, at in newest.items()}
    assert carried_rates(usable_rates(spark.createDataFrame([], RATE_SCHEMA))).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_outliers(spark, folder):
    groups = defaultdict(list)
    for bid in plain.eur_bids(*_tables(folder)[:2]):
        if bid["motelId"] is not None:
            groups[bid["motelId"], bid["losa"]].append(bid)
    expected = []
    for (motel, losa), bids in groups.items():
        middle = median(b["eur"] for b in bids)
        expected += [(motel, plain.text(b["at"]), losa, b["eur"], middle) for b in bids if not (b["eur"] * 3 >= middle and b["eur"] <= middle * 3)]
    assert expected and not diff(expected, _got(analytics.price_outliers(spark, data_dir(folder))))


@pytest.mark.parametrize("folder", FOLDERS)
def test_market_price_index(spark, folder):
    prices = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for bid in plain.eur_bids(*_tables(folder)[:2]):
        if bid["motelId"] is not None and bid["eur"] > 0:
            prices[bid["losa"]][f"{bid['at']:%Y-%m-%d}"][bid["motelId"]].append(bid["eur"])
    expected = {}
    for losa, days in prices.items():
        means, level = {day: {m: float(sum(p)) / len(p) for m, p in motels.items()} for day, motels in days.items()}, 100.0
        for before, day in zip([None, *sorted(means)], sorted(means)):
            both = means[day].keys() & means.get(before, {}).keys()
            level *= math.exp(sum(math.log(means[day][m] / means[before][m]) for m in both) / len(both)) if both else 1
            expected[losa, day] = (level, len(both))
    got = {(r.losa, r.bid_day): (r.price_index, r.matched_motels) for r in analytics.market_price_index(spark, data_dir(folder)).collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k], rel=1e-9) for k in expected)


def test_index_ignores_motels_that_come_and_go(spark):
    day = 16_801 * 24
    rows = [("a", day, "US", 10), ("a", day + 3, "US", 10), ("a", day + 24, "US", 10), ("dear", day + 25, "US", 900), ("a", day + 72, "US", 11), (None, day + 72, "US", 1), ("b", day + 72, "US", 5), ("b", day + 96, "US", 6), ("c", day + 96, "US", -6)]
    converted = spark.createDataFrame(rows, "motelId string, bid_hour long, losa string, price_eur int").selectExpr("* except (price_eur)", "cast(price_eur as decimal(29,3)) price_eur")
    got = [(r.bid_day, round(r.price_index, 6), r.matched_motels) for r in market.market_price_index(converted).orderBy("bid_day").collect()]
    assert got == [("2016-01-01", 100, 0), ("2016-01-02", 100, 1), ("2016-01-04", 110, 1), ("2016-01-05", 132, 1)]
