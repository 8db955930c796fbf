"""Batch jobs that write to the warehouse. Each is idempotent and safe to rerun after an interruption."""
