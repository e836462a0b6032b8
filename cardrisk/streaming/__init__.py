"""Structured Streaming jobs. They never drop late rows and resume from checkpoints with exactly-once semantics.

Counters are kept in Spark's state store, bounded by the number of versions or calendar periods. Unbounded state (seen
IDs, card histories, fraud labels) is kept in tables, from which each micro-batch reads only the subset it needs.
"""
