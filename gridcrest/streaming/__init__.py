"""Structured Streaming jobs that keep the warehouse's live tables up to date.

Revisions can arrive months late and must never be dropped, so no watermark can bound Spark's state store. State is
kept in the stored tables instead: each micro-batch reads only the affected days or hours and writes only the changes.
These merges are idempotent and order-independent, so reprocessing a batch after a restart is safe.
"""
