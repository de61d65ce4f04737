"""Operators for preparing text corpora: filtering, deduplication, scoring, packing, output."""
