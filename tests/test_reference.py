"""Every query with reference SQL returns the same multiset as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from bidflow.plans import analytics, cleaning, enrichment, files, jobs, quality, rates
from bidflow.plans.reference_sql import reference_sql
from bidflow.streaming import queries as streaming_queries
from support import data_dir, diff, run_reference

QUERIES = {
    "cheapest_bid_per_motel_hour": analytics.cheapest_bid_per_motel_hour,
    "top3_cheapest_motels_per_hour_market": analytics.top3_cheapest_motels_per_hour_market,
    "hourly_error_rate": quality.hourly_error_rate,
    "daily_error_counts": quality.daily_error_counts,
    "top_error_motels": quality.top_error_motels,
    "hourly_market_price_stats": analytics.hourly_market_price_stats,
    "daily_motel_market_prices": analytics.daily_motel_market_prices,
    "market_price_spread": cleaning.market_price_spread,
    "motel_market_coverage": enrichment.motel_market_coverage,
    "top_motels_by_bids": quality.top_motels_by_bids,
    "cheapest_motel_per_country_day": analytics.cheapest_motel_per_country_day,
    "asof_eur_bids": cleaning.asof_eur_bids,
    "wide_eur_bids": cleaning.wide_eur_bids,
    "eur_bids_keep_null_marker": cleaning.eur_bids_keep_null_marker,
    "enriched_bids_keep_unknown": enrichment.enriched_bids_keep_unknown,
    "eur_bids_keep_unrated": cleaning.eur_bids_keep_unrated,
    "eur_rate_hourly_change": rates.eur_rate_hourly_change,
    "error_message_catalog": quality.error_message_catalog,
    "eur_bids_scaled_factor": cleaning.eur_bids_scaled_factor,
    "eur_bids": cleaning.eur_bids,
    "enriched_bids": enrichment.enriched_bids,
    "motel_bids_job": jobs.run_motel_bids_job,
    "bid_files_job": jobs.run_bid_files_job,
    "erroneous_counts": quality.erroneous_counts,
    "rate_report": rates.rate_report,
    "bid_lines_scan": files.bid_lines_scan,
    "eur_rate_table": rates.eur_rate_table,
    "motel_table": enrichment.motel_table,
    "rate_line_mapping": rates.rate_line_mapping,
    "error_counts_csv_with_header": quality.error_counts_csv_with_header,
    "typed_bid_items": cleaning.typed_bid_items,
    "typed_error_items": cleaning.typed_error_items,
    "price_triple_counts": cleaning.price_triple_counts,
    "price_triple_rate_counts": cleaning.price_triple_rate_counts,
    "motel_error_counts_sql": quality.motel_error_counts_sql,
    "rate_report_preview": rates.rate_report_preview,
    "bid_error_flags": quality.bid_error_flags,
    "bid_row_balance": quality.bid_row_balance,
    "bid_date_normalization": quality.bid_date_normalization,
    "motel_error_share": quality.motel_error_share,
    "eur_bids_daily_folders": jobs.eur_bids_daily_folders,
    "lateness_profile": files.lateness_profile,
    "motel_price_changes": analytics.motel_price_changes,
    "invalid_price_report": cleaning.invalid_price_report,
    "bids_without_rate": cleaning.bids_without_rate,
    "bids_unknown_motel": enrichment.bids_unknown_motel,
    "motels_without_bids": enrichment.motels_without_bids,
    "rate_gaps": rates.rate_gaps,
    "rate_conflicts": rates.rate_conflicts,
    "duplicate_bid_rows": quality.duplicate_bid_rows,
    "bid_line_quarantine": files.bid_line_quarantine,
    "file_ingest_audit": files.file_ingest_audit,
    "stream_eur_bids": streaming_queries.stream_eur_bids,
    "stream_bid_files_enriched": streaming_queries.stream_bid_files_enriched,
    "stream_hourly_error_counts": streaming_queries.stream_hourly_error_counts,
    "incremental_file_load": files.incremental_file_load,
    "resent_files": files.resent_files,
    "bids_in_currency": cleaning.bids_in_currency,
    "motel_recommendation": analytics.motel_recommendation,
    "motel_price_volatility": analytics.motel_price_volatility,
    "asof_rate_age_profile": cleaning.asof_rate_age_profile,
}

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_on_odd_tables(spark, name):
    folder = data_dir("odd")
    got = [tuple(r) for r in QUERIES[name](spark, folder).collect()]
    problem = diff(run_reference(SQL[name], folder), got)
    assert not problem, problem


@pytest.mark.parametrize("name", ["eur_bids", "enriched_bids", "erroneous_counts", "rate_report", "bid_lines_scan"])
def test_query_matches_reference_at_small_scale(spark, name):
    folder = data_dir("sf0.001")
    got = [tuple(r) for r in QUERIES[name](spark, folder).collect()]
    problem = diff(run_reference(SQL[name], folder), got)
    assert not problem, problem


def test_resent_files_are_found_at_larger_scale(spark):
    folder = data_dir("sf0.1")
    got = [tuple(r) for r in files.resent_files(spark, folder).collect()]
    assert got, "the sf0.1 landing data carries resent files"
    problem = diff(run_reference(SQL["resent_files"], folder), got)
    assert not problem, problem


def test_every_reference_query_is_tested():
    assert set(SQL) == set(QUERIES)
