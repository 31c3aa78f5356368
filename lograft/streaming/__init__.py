"""Structured Streaming jobs with checkpointed state.

Each ``start_*`` function takes a streaming DataFrame (a Kafka source, a file
stream or a table read with :func:`lograft.sources.tables.stream_table`),
a checkpoint folder and a trigger, and returns the running query.
Update-mode results are merged into stored tables keyed by micro-batch id, so
a retried batch is never counted twice.
"""
