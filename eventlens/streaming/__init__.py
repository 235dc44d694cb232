"""Structured Streaming forms of the jobs.

Sources are read with ``readStream``; each micro-batch goes through
``foreachBatch``, whose writes are overwrites of a folder named after the
batch id, so a batch replayed after a restart replaces its own output and
the final result does not change.  Offsets live in the query's checkpoint.
"""
