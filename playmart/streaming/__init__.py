"""Streaming table updates from files, with exactly-once semantics across restarts.

Data can arrive days late and late rows must not be dropped, so no watermarks are used. Small
running aggregates are kept in Spark's state store. State that grows with the log is kept in tables,
where each micro-batch reads and rewrites only the affected partitions.
"""
