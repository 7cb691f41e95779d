"""Jobs that correct their table in place: late files, resent files, stopped runs."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

import plain
from bidflow.daily_store import DailyStore
from bidflow.plans import refresh
from bidflow.schemas import LINE_SCHEMA, RATE_SCHEMA
from support import data_dir, diff

# Made-up files: price lines of two motels over two days.
RATES = [("5-1-1-2016", "Euro", "EUR", "0.5"), ("5-2-1-2016", "Euro", "EUR", "2"), ("6-2-1-2016", "Euro", "EUR", "n/a")]


def _line(motel: str, day: int, us: str, ca: str = "") -> str:
    return f"{motel},5-{day}-1-2016,1,,,{us},,,{ca}"


FILES = {
    "a": (1, [_line("m1", 1, "10"), _line("m1", 1, "10", "4"), "", "m2,5-1-1-2016,ERROR_NO_BIDS"]),
    "b": (2, [_line("m1", 2, "3"), _line("", 2, "3"), "m1,6-2-1-2016,1,,,7"]),
    "late": (3, [_line("m1", 1, "6", "NaN")]),
    "a-resend": (4, [_line("m1", 1, "10"), _line("m1", 1, "10", "4"), "", "m2,5-1-1-2016,ERROR_NO_BIDS"]),
    "blank": (5, [""]),
}


def _landed(spark, *names):
    rows = [(name, datetime(2016, 1, 3, FILES[name][0]), i, value) for name in names for i, value in enumerate(FILES[name][1], 1)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


@pytest.fixture()
def rates(spark):
    return spark.createDataFrame(RATES, RATE_SCHEMA)


EXPECTED = [
    ("m1", "2016-01-01", "US", 3, Decimal("3.000"), Decimal("5.000"), 13 / 3),
    ("m1", "2016-01-01", "CA", 1, Decimal("2.000"), Decimal("2.000"), 2.0),
    ("m1", "2016-01-02", "US", 1, Decimal("6.000"), Decimal("6.000"), 6.0),
]


def _prices(spark, path):
    return [tuple(r) for r in refresh.daily_prices(spark, path).collect()]


def test_daily_prices_with_late_and_resent_files(spark, rates, scratch):
    path = f"{scratch}/prices"
    assert _prices(spark, path) == []
    store = DailyStore(spark, path, refresh.PRICE_SCHEMA, "bid_day")
    assert refresh.refresh_daily_prices(spark, _landed(spark, "a", "b"), rates, path)
    before = store.latest()
    # The next run touches the first day only; the second day keeps its folder.
    assert refresh.refresh_daily_prices(spark, _landed(spark, "a", "b", "late", "a-resend", "blank"), rates, path)
    after = store.latest()
    assert {day for day in after.days if after.days[day] != before.days.get(day)} == {"2016-01-01"}
    assert not diff(EXPECTED, _prices(spark, path))
    assert not refresh.refresh_daily_prices(spark, _landed(spark, *FILES), rates, path)
    assert store.latest() == after


def test_order_of_files_does_not_matter(spark, rates, scratch, monkeypatch):
    monkeypatch.setattr("bidflow.daily_store.MOST_LISTS", 2)  # file lists are joined on the way
    for name in ("a-resend", "blank", "late", "b", "a"):
        refresh.refresh_daily_prices(spark, _landed(spark, name), rates, f"{scratch}/prices")
    assert not diff(EXPECTED, _prices(spark, f"{scratch}/prices"))


@pytest.mark.parametrize("stop_at", ["files", "days", "commit"])
def test_a_stopped_run_changes_nothing(spark, rates, scratch, monkeypatch, stop_at):
    path = f"{scratch}/prices"
    refresh.refresh_daily_prices(spark, _landed(spark, "a", "b"), rates, path)
    state = _prices(spark, path)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        target = {"files": "bidflow.plans.refresh.first_of_content", "days": "bidflow.daily_store.file_names", "commit": "bidflow.daily_store.create_text"}
        if stop_at == "days":
            real = refresh.DailyStore.latest
            before = real(DailyStore(spark, path, refresh.PRICE_SCHEMA, "bid_day"))
            patched.setattr(refresh.DailyStore, "latest", lambda self: before)
        patched.setattr(target[stop_at], stop)
        refresh.refresh_daily_prices(spark, _landed(spark, *FILES), rates, path)
    assert not diff(state, _prices(spark, path))
    refresh.refresh_daily_prices(spark, _landed(spark, *FILES), rates, path)
    assert not diff(EXPECTED, _prices(spark, path))


def test_two_runs_at_once_cannot_both_commit(spark, rates, scratch, monkeypatch):
    path = f"{scratch}/prices"
    real = refresh.first_of_content

    def other_run_first(files):
        monkeypatch.setattr(refresh, "first_of_content", real)
        refresh.refresh_daily_prices(spark, _landed(spark, "a"), rates, path)
        return real(files)

    monkeypatch.setattr(refresh, "first_of_content", other_run_first)
    with pytest.raises(Exception, match="exist"):
        refresh.refresh_daily_prices(spark, _landed(spark, "b"), rates, path)
    refresh.refresh_daily_prices(spark, _landed(spark, *FILES), rates, path)
    assert not diff(EXPECTED, _prices(spark, path))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_daily_price_job_matches_plain_python(spark, folder):
    folder = data_dir(folder)
    counted = {names[0][1] for names in plain.file_contents(plain.rows(folder, "bid_file_lines")).values()}
    bids = [b for b in map(plain.parse_line, plain.rows(folder, "bid_file_lines")) if b and b["file_name"] in counted and b["motelId"] is not None]
    groups = defaultdict(list)
    for bid in plain.eur_bids(bids, plain.rows(folder, "exchange_rates")):
        groups[bid["motelId"], f"{bid['at']:%Y-%m-%d}", bid["losa"]].append(bid["eur"])
    expected = [(*key, len(p), min(p), max(p), float(sum(p)) / len(p)) for key, p in groups.items()]
    assert expected and not diff(expected, [tuple(r) for r in refresh.daily_price_refresh_job(spark, folder).collect()])


def _plain_history(lines: list[dict]) -> list[tuple]:
    counted = {names[0][1] for names in plain.file_contents(lines).values()}
    asked = defaultdict(dict)
    for line in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        bid = plain.parse_line(line)
        if line["file_name"] in counted and bid and bid["motelId"] is not None and plain.is_priced(bid) and plain.hour(bid["bidDate"]):
            for market in filter(lambda m: plain.valid(bid[m]), plain.MARKETS):
                asked[bid["motelId"], market, plain.text(plain.hour(bid["bidDate"]))][line["file_modified"]] = bid[market]
    out = []
    for key, prices in asked.items():
        versions = []
        for at, price in sorted(prices.items()):
            if not versions or versions[-1][1] != price:
                versions.append((at, price))
        ends = [at for at, _ in versions[1:]] + [None]
        out += [(*key, at, end, price) for (at, price), end in zip(versions, ends)]
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_price_history_matches_plain_python(spark, folder):
    expected = _plain_history(plain.rows(data_dir(folder), "bid_file_lines"))
    assert expected and not diff(expected, [tuple(r) for r in refresh.price_history_job(spark, data_dir(folder)).collect()])


def test_price_history_in_any_order(spark, scratch, monkeypatch):
    # One motel asks 5, 7 and 5 again; the copy of the first file lands between, and is seen first.
    files = {"one": (1, ["m,5-1-1-2016,1,,,5"]), "copy": (2, ["m,5-1-1-2016,1,,,5"]), "two": (2, ["m,5-1-1-2016,1,,,7", "m,5-1-1-2016,1,,,6"]),
             "three": (4, ["m,5-1-1-2016,1,,,5", "x"])}
    monkeypatch.setattr("test_refresh.FILES", files)
    for order in (("copy", "two", "three", "one"), ("three", "one", "copy", "two")):
        path = f"{scratch}/{order[0]}"
        for name in order:
            refresh.refresh_price_history(spark, _landed(spark, name), path)
        got = [tuple(r) for r in refresh.price_history(spark, path).collect()]
        at = lambda h: datetime(2016, 1, 3, h)
        hour = ("m", "US", "2016-01-01 05:00")
        assert not diff([(*hour, at(1), at(2), 5.0), (*hour, at(2), at(4), 6.0), (*hour, at(4), None, 5.0)], got)
    assert os.path.exists(f"{path}/_commits/000000000004")
