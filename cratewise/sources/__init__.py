"""Readers and writers for Parquet tables, the versioned warehouse, spreadsheets and scratch storage."""
