"""Structured Streaming versions of the delivery jobs.

Sinks are written with ``foreachBatch`` into one folder per micro-batch (``epoch=N``),
overwritten as a whole when a micro-batch is replayed after a restart. Together with
the checkpointed source offsets this makes every sink exactly-once: a restarted query
neither skips nor repeats a line. Stateful steps (de-duplication, aggregation) keep
their state in the checkpoint, so a restart continues where the last run stopped.
"""
