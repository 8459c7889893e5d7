"""Structured Streaming jobs that maintain per-key results incrementally."""
