"""Structured Streaming jobs that keep marts current as events arrive."""
