"""Prepare LLM training data from a raw text corpus: filtering, deduplication, PII redaction and sequence packing.

The operators take and return DataFrames; `plans` applies each to a folder of tables. Nothing outside
this package depends on it.
"""
