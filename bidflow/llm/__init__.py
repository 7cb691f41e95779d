"""Operators for preparing text corpora: quality rules, duplicate removal, packing, tokenisation, fingerprints and archives."""
