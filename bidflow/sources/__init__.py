"""Sources and sinks: schema-bound table readers, CSV I/O and landed-line parsing."""

from bidflow.sources.csv import read_csv_output, read_csv_table, read_text_lines, write_csv
from bidflow.sources.lines import parse_bid_lines, quarantine_lines, read_landed_files
from bidflow.sources.tables import Tables, read_bids, read_lines, read_motels, read_rates, read_table

__all__ = [
    "Tables",
    "parse_bid_lines",
    "quarantine_lines",
    "read_bids",
    "read_csv_output",
    "read_csv_table",
    "read_landed_files",
    "read_lines",
    "read_motels",
    "read_rates",
    "read_table",
    "read_text_lines",
    "write_csv",
]
