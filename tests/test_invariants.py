"""Laws that tie the queries together, checked on the odd tables (NULLs, repeats, junk)."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from bidflow.operators import motels as motel_ops
from bidflow.operators import pricing, quality
from bidflow.sources.tables import Tables
from support import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("odd"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_row_balance_adds_up(tables):
    balance = quality.bid_row_balance(tables.bid_feed)
    totals = balance.agg(*[F.sum(c).alias(c) for c in ("error_rows", "priced_rows", "null_marker_rows", "total_rows")]).first()
    assert totals["error_rows"] + totals["priced_rows"] + totals["null_marker_rows"] == totals["total_rows"]
    assert totals["total_rows"] == tables.bid_feed.count()


def test_error_counts_add_up_to_error_rows(tables):
    counted = quality.erroneous_counts(tables.bid_feed).agg(F.sum("error_count")).first()[0]
    assert counted == tables.bid_feed.where(F.col("HU").contains("ERROR")).count()


def test_converted_and_quarantined_bids_cover_every_valid_price(tables):
    bids, rates = tables.bid_feed, tables.exchange_rates
    valid = pricing.unpivot_markets(pricing.hourly_bids(bids), ["motelId", "bid_hour"]).count()
    assert pricing.eur_bids(bids, rates).count() + pricing.bids_without_rate(bids, rates).count() == valid
    assert pricing.eur_bids(bids, rates, keep_unrated=True).count() == valid


def test_motel_joins_add_no_rows(tables):
    eur = pricing.eur_bids(tables.bid_feed, tables.exchange_rates)
    known = motel_ops.enriched_bids(eur, tables.motels)
    unknown = motel_ops.unknown_motel_bids(eur, tables.motels)
    assert _rows(known.drop("motelName")) + _rows(unknown) == _rows(eur)
    assert motel_ops.enriched_bids(eur, tables.motels, how="left").count() == eur.count()


def test_null_marker_rows_only_add(tables):
    bids, rates = tables.bid_feed, tables.exchange_rates
    base = _rows(pricing.eur_bids(bids, rates))
    wider = _rows(pricing.eur_bids(bids, rates, keep_null_marker=True))
    only_null = _rows(pricing.eur_bids(bids.where(F.col("HU").isNull()), rates, keep_null_marker=True))
    assert base + only_null == wider


def test_results_do_not_depend_on_partitioning(spark, tables):
    bids, rates = tables.bid_feed, tables.exchange_rates
    one = _rows(pricing.eur_bids(bids.coalesce(1), rates))
    many = _rows(pricing.eur_bids(bids.repartition(13), rates))
    assert one == many
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        counts_3 = _rows(quality.erroneous_counts(bids))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert counts_3 == _rows(quality.erroneous_counts(bids))


def test_results_do_not_depend_on_session_zone(spark, tables):
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(_rows(pricing.eur_bids(tables.bid_feed, tables.exchange_rates)))
        finally:
            spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1]


def test_results_do_not_depend_on_ansi_mode(spark, tables):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append(_rows(pricing.eur_bids(tables.bid_feed, tables.exchange_rates)))
        finally:
            spark.conf.set("spark.sql.ansi.enabled", previous)
    assert results[0] == results[1]


def test_error_tests_agree(tables):
    from bidflow.functions.markers import is_error, is_error_like, is_error_regex

    bids = tables.bid_feed
    assert _rows(quality.erroneous_counts_regex(bids)) == _rows(quality.erroneous_counts(bids))
    disagree = bids.where(
        (is_error("HU") != is_error_regex("HU")) | (is_error("HU") != is_error_like("HU"))
    ).count()
    assert disagree == 0
