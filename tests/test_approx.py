"""Approximate queries stay within their error bounds against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidflow.plans import analytics, quality
from bidflow.operators.pricing import eur_bids
from bidflow.functions.dates import convert_date
from bidflow.sources.tables import Tables
from support import data_dir


def test_distinct_motels_per_hour_within_bounds(spark):
    folder = data_dir("sf0.01")
    bids = Tables(spark, folder).bid_feed
    exact = (
        bids.where(F.col("motelId").isNotNull())
        .select(convert_date("bidDate").alias("bid_time"), "motelId")
        .where(F.col("bid_time").isNotNull())
        .groupBy("bid_time")
        .agg(F.count_distinct("motelId").alias("exact"))
    )
    joined = quality.approx_distinct_motels_per_hour(spark, folder).join(exact, "bid_time", "full")
    rows = joined.select((F.abs(F.col("motel_estimate") - F.col("exact")) / F.col("exact")).alias("err")).collect()
    errors = [r.err for r in rows]
    assert all(e is not None for e in errors)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_price_quantiles_rank_within_one_percent(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    eur = eur_bids(t.bid_feed, t.exchange_rates)
    estimates = {r.losa: r for r in analytics.approx_price_quantiles(spark, folder).collect()}
    ranked = eur.select("losa", F.col("price_eur").cast("double").alias("p"))
    counts = {r.losa: r["n"] for r in ranked.groupBy("losa").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(estimates) == set(counts)
    for losa, n in counts.items():
        prices = ranked.where(F.col("losa") == losa)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = estimates[losa][field]
            below = prices.where(F.col("p") < value).count()
            at_most = prices.where(F.col("p") <= value).count()
            target = q * n
            # Some rank the value holds among the market's rows lies within 1% of n of the exact rank.
            assert below - 0.01 * n <= target <= at_most + 0.01 * n, (losa, field)
