"""The rules of the bid data in plain Python, to check the Spark queries against."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq

FIELDS = "motelId bidDate HU UK NL US MX AU CA CN KR BE I JP IN HN GY DE".split()
MARKETS = ("US", "CA", "MX")
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def hour(text: str | None) -> datetime | None:
    """The hour that an ``H-d-M-yyyy`` text names."""
    if text is None or not re.fullmatch(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", text):
        return None
    h, d, m, y = map(int, text.split("-"))
    try:
        return datetime(y, m, d, h)
    except ValueError:
        return None


def text(moment: datetime | None) -> str | None:
    return moment and moment.strftime("%Y-%m-%d %H:00")


def valid(price: float | None) -> bool:
    return price is not None and math.isfinite(price) and abs(price) < 1e12


def is_priced(row: dict) -> bool:
    return row["HU"] is not None and "ERROR" not in row["HU"]


def usable_rates(rates: list[dict], currency: str = "EUR") -> dict[datetime, Decimal]:
    """The rate of every hour that has exactly one."""
    found: dict[datetime, set] = {}
    for row in rates:
        value = (row["ExchangeRate"] or "").strip()
        if row["CurrencyCode"] == currency and hour(row["ValidFrom"]) and re.fullmatch(NUMBER, value):
            found.setdefault(hour(row["ValidFrom"]), set()).add(Decimal(value))
    return {at: next(iter(values)) for at, values in found.items() if len(values) == 1}


def convert(price: float, rate: Decimal) -> Decimal:
    exact = Decimal(repr(price)).quantize(Decimal("0.000001"), "ROUND_HALF_UP") * rate
    return exact.quantize(Decimal("0.001"), ROUND_HALF_EVEN)


def eur_bids(bids: list[dict], rates: list[dict]) -> list[dict]:
    """One row per convertible price: the bid's own fields with ``at`` (hour), ``losa`` and ``eur``."""
    usable, out = usable_rates(rates), []
    for row in bids:
        at = hour(row["bidDate"])
        if is_priced(row) and at in usable:
            out += [{**row, "at": at, "losa": m, "eur": convert(row[m], usable[at])} for m in MARKETS if valid(row[m])]
    return out


def parse_line(line: dict) -> dict | None:
    """The bid of a landed line, with the line's own fields, or None for blank and header lines."""
    value = line["value"].removesuffix("\r").removeprefix("﻿")
    fields = value.split(",")
    if value == "" or fields[0] == "motelId":
        return None
    bid = dict.fromkeys(FIELDS)
    for name, field in zip(FIELDS, fields):
        if len(field) > 1 and field[0] == field[-1] == '"':
            field = field[1:-1]
        if name in FIELDS[:3]:
            bid[name] = field or None
        elif re.fullmatch(rf"{NUMBER}|[+-]?(NaN|Infinity)", field.strip()):
            bid[name] = float(field.strip())
    return {**{k: line[k] for k in ("file_name", "file_modified", "line_no")}, **bid}


def file_contents(lines: list[dict]) -> dict[tuple, list[tuple]]:
    """Files by their lines; each list has (file_modified, file_name) in order of landing."""
    files: dict[tuple, list] = {}
    for line in lines:
        files.setdefault((line["file_modified"], line["file_name"]), []).append((line["line_no"], line["value"]))
    found: dict[tuple, list] = {}
    for name in sorted(files):
        found.setdefault(tuple(sorted(files[name])), []).append(name)
    return found


HOUR = timedelta(hours=1)
