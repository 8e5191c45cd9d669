"""Prepare training data from a text corpus: filtering, deduplication, tokenization and packing.

The operators take DataFrames with ``doc_id`` (bigint) and ``text`` columns. Nothing else in the
library depends on this package.
"""
