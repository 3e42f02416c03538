"""Streaming queries that incrementally update tables as files arrive.

Readings can arrive many months late and must still be included, so no query uses a watermark. Each query is an
order-independent aggregation. Spark's checkpoint ensures each file is counted exactly once, and only the rows
changed by a micro-batch are written.
"""
