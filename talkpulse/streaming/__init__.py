"""Structured Streaming jobs.  Each reads topics as unbounded tables from their
earliest offsets, keeps its state and offsets in a checkpoint, and writes an
exactly-once output (a file sink, or a micro-batch sink that skips batches
it has already committed)."""
