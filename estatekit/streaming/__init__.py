"""Structured Streaming versions of the incremental jobs.

Sources are folders that receive files as data arrives (one file per
delivery). Sinks are exactly-once across restarts: either Spark's file sink
(append with its own commit log) or ``foreachBatch`` writes that overwrite
one folder per micro-batch id, so a replayed batch replaces its own output
instead of adding to it.
"""
