"""Structured Streaming jobs over arriving log lines.

Sources are streaming DataFrames with the columns of ``access_lines``.  Each
job checkpoints its progress (and any native operator state) in its
checkpoint folder; outputs written in ``foreachBatch`` are keyed by batch id
or recomputed from stored facts, so a batch replayed after a restart leaves
the same tables.
"""
