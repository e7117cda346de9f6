"""Idempotent batch jobs that modify stored tables or publish files."""
