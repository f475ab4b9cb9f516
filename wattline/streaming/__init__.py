"""Continuous variants of the loads, the document parser and the coverage gate.

Each stream reads landed files with a declared schema and applies the same
operators as the batch jobs inside ``foreachBatch``. Every batch write is
idempotent (anti-joins on keys, or rewrites of whole partitions from the
state), so a micro-batch replayed after a restart neither loses nor repeats
rows, and the checkpoint keeps the set of files already seen.
"""
