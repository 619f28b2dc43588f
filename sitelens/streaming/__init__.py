"""Incremental versions of two jobs on Structured Streaming.

Both keep per-key state in Spark's state store and write each micro-batch's
updated keys to an upsert log, which is compacted as it grows.  A batch that is
replayed after a restart neither loses nor double-applies rows.  Reading the log
takes each key's row from its latest batch.
"""
