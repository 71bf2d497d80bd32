"""Structured Streaming jobs that incrementally update stored tables.

Messages can arrive hours late and more than once. When none may be dropped, a watermark could never evict state
from Spark's state store, so those jobs keep their state in time-partitioned Parquet instead: each batch reads and
writes only the affected periods, executors are stateless between batches, and replaying a batch is idempotent.
When hourly windows can be finalized, ``closed_hours`` uses the state store with a watermark.
"""
