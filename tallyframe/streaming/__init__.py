"""Structured Streaming versions of the crawl-store and cell jobs.

Sinks are folders of per-batch partitions (``batch=<id>``).  A batch always
overwrites its own partition, so a batch replayed after a restart replaces
what its failed attempt wrote; progress lives in the query checkpoint.
"""
