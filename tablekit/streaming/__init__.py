"""Structured Streaming jobs for delivered packed records, with exactly-once table sinks."""
