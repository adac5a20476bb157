"""Idempotent batch jobs that write tables. Rerunning after a failure creates no duplicates."""
