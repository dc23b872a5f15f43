"""Structured Streaming jobs that process Bronze loads as they arrive."""
