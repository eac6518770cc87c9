"""Structured Streaming jobs that keep bronze, silver and the marts current as drops land."""
