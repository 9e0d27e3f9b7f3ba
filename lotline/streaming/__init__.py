"""Structured Streaming versions of the flow: the raw feed lands continuously,
is de-duplicated by id however late a copy arrives, classified as it lands,
routed to review, and merged into keyed stores of current decisions, the
consumer inventory and per-day quality counts.

Every query writes through a checkpoint, so a restart resumes without losing
or repeating rows. Keyed stores are committed as whole runs of a
``TableStore`` from ``foreachBatch``, tagged with the micro-batch id, so a
micro-batch replayed after a failure is recognised and skipped.
"""
