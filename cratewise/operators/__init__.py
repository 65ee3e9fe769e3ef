"""Transformations that take tables or DataFrames and return DataFrames. They write only to scratch tables."""
