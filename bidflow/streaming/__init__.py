"""Structured Streaming jobs: landed-file enrichment, running error counts and EUR conversion."""

from bidflow.streaming.jobs import (
    bid_record_stream,
    landed_line_stream,
    line_table_stream,
    read_batch_output,
    read_latest_counts,
    run_enriched_file_stream,
    run_enriched_line_stream,
    run_error_count_line_stream,
    run_error_count_stream,
    run_eur_bid_stream,
)

__all__ = [
    "bid_record_stream",
    "landed_line_stream",
    "line_table_stream",
    "read_batch_output",
    "read_latest_counts",
    "run_enriched_file_stream",
    "run_enriched_line_stream",
    "run_error_count_line_stream",
    "run_error_count_stream",
    "run_eur_bid_stream",
]
