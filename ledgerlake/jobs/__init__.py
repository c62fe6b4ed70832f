"""Batch jobs that write to a lake. All are idempotent and safe to rerun or restart."""
