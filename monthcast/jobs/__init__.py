"""Idempotent batch jobs that write their results to storage."""
