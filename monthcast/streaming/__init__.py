"""Structured Streaming jobs that update tables incrementally as input files arrive."""
