"""Structured Streaming jobs.

Each ``start_*`` function takes a session and a ``StreamConfig``, starts its queries and yields
them for ``runtime.supervise_queries`` to run. All jobs are checkpointed and include late messages.
"""
