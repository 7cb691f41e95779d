"""Physical plans: pruned and filtered scans, no Python evaluation, no cartesian products."""

from __future__ import annotations

import pytest

from bidflow.plans import analytics, cleaning, enrichment, files, quality, rates
from support import data_dir

CORE = {
    "eur_bids": cleaning.eur_bids,
    "enriched_bids": enrichment.enriched_bids,
    "asof_eur_bids": cleaning.asof_eur_bids,
    "wide_eur_bids": cleaning.wide_eur_bids,
    "top3": analytics.top3_cheapest_motels_per_hour_market,
    "cheapest_country_day": analytics.cheapest_motel_per_country_day,
    "price_changes": analytics.motel_price_changes,
    "erroneous": quality.motel_error_counts_sql,
    "rate_gaps": rates.rate_gaps,
    "bid_lines_scan": files.bid_lines_scan,
    "resent_files": files.resent_files,
    "file_audit": files.file_ingest_audit,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CORE))
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(CORE[name](spark, data_dir("sf0.001")))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} plans {operator}"


def test_bid_scan_is_pruned_and_filtered(spark):
    plan = _plan(cleaning.eur_bids(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<motelId:string,bidDate:string,HU:string,US:double,MX:double,CA:double>" in plan
    assert "PushedFilters: [IsNotNull(HU), Not(StringContains(HU,ERROR))]" in plan


def test_error_counts_read_two_columns(spark):
    from bidflow.operators.quality import erroneous_counts
    from bidflow.sources.tables import Tables

    plan = _plan(erroneous_counts(Tables(spark, data_dir("sf0.001")).bid_feed))
    assert "ReadSchema: struct<bidDate:string,HU:string>" in plan
    assert "StringContains(HU,ERROR)" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_small_rate_table_is_broadcast(spark):
    plan = _plan(cleaning.eur_bids(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(analytics.top3_cheapest_motels_per_hour_market(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("query", [analytics.motel_price_forecast, analytics.price_outliers])
def test_medians_leave_the_prices_in_place(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("query", [analytics.motel_price_volatility, quality.duplicate_bid_rows, analytics.motel_price_changes])
def test_bids_are_dealt_before_they_are_grouped(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    above, below = plan.rsplit("Exchange hashpartitioning(motelId", 1)
    assert "HashAggregate(keys=[motelId" in above
    assert "HashAggregate(keys=[motelId" not in below
