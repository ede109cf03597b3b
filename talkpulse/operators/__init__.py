"""Reusable DataFrame operators: join-and-count, compaction, series, scans, sketches."""
