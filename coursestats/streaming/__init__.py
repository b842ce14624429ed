"""Incremental jobs on Structured Streaming.

Both jobs keep a table current while input arrives in micro-batches, keep
their progress in a checkpoint folder so that a restart neither loses nor
repeats input, and write each micro-batch by rewriting only the week
partitions it touches.
"""
