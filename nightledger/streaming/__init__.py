"""Structured Streaming jobs that process files as they land.

Transactions can arrive weeks late, and late data must never be dropped. A watermark could therefore never evict
state, so these jobs keep their state in warehouse tables instead of the state store. Each micro-batch reads and
rewrites only the affected day partitions, and commits its tables atomically with its batch ID.
"""
