"""Property tests: hour parsing and price parsing against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bidflow.functions.dates import convert_date
from bidflow.functions.numbers import parse_price_text

HOUR_TEXT = re.compile(r"\d{1,2}-\d{1,2}-\d{1,2}-\d{4}")


def expected_hour(text):
    if text is None or not HOUR_TEXT.fullmatch(text) or not text.isascii():
        return None
    hour, day, month, year = (int(p) for p in text.split("-"))
    try:
        stamp = datetime.datetime(year, month, day, hour)
    except ValueError:
        return None
    return f"{stamp.year:04d}-{stamp.month:02d}-{stamp.day:02d} {stamp.hour:02d}:00"


field = st.one_of(st.integers(0, 40).map(str), st.integers(0, 9).map(lambda n: f"0{n}"), st.sampled_from(["", "x", "1a", "000", " 1"]))
year = st.one_of(st.integers(1, 9999).map(lambda y: f"{y:04d}"), st.sampled_from(["16", "20160", "2016 "]))
hour_texts = st.one_of(
    st.tuples(field, field, field, year).map("-".join),
    st.text(alphabet="0123456789- /\n", max_size=14),
    st.none(),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(hour_texts, min_size=20, max_size=60))
def test_hour_parsing_matches_the_calendar(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(convert_date("v")).collect()]
    assert got == [expected_hour(t) for t in texts]


PRICE = re.compile(r"[+-]?(\d+\.?\d*|\.\d+|NaN|Infinity)")


def expected_price(text):
    if text is None:
        return None
    trimmed = text.strip(" \t\n\x0b\f\r")
    if not PRICE.fullmatch(trimmed):
        return None
    return float(trimmed.replace("Infinity", "inf"))


price_texts = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda f: f"{f:.4f}"),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["NaN", "-NaN", "+Infinity", "-Infinity", " 2.50 ", ".5", "1.", "1e3", "1,5", "n/a", "", "abc", "--1"]),
    st.none(),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(price_texts, min_size=10, max_size=40))
def test_price_parsing_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_price_text("v")).collect()]
    for text, value in zip(texts, got):
        want = expected_price(text)
        if want is not None and want != want:
            assert value != value, text
        else:
            assert value == want, text
