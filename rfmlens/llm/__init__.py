"""Operators that prepare large text corpora: scoring, deduplication, scanning, tokenising, packing and search."""
