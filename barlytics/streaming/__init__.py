"""Continuous versions of the loads and reports with Structured Streaming.

Sources are folders where deliveries land as files; each job checkpoints its
progress (and state) so it resumes after a stop.  Sinks use ``foreachBatch``
and write each micro-batch to its own epoch folder with overwrite, so a
micro-batch replayed after a failure replaces its earlier attempt instead of
adding to it.
"""
