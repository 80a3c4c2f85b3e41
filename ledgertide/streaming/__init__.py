"""Structured Streaming jobs that keep tables up to date and resume from checkpoints.

Backfills and repairs produce rows that arrive days or months late, so no stream uses a watermark
or drops late data.
"""
