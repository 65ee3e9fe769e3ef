"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Late data is always processed, so no job uses a watermark. A job with an unbounded key space keeps its
state in its target table, where each micro-batch appends or rewrites only the affected partitions.
"""
