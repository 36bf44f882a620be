"""Warehouse loads implemented as Structured Streaming jobs.

Each job takes streaming DataFrames and returns a writer with its checkpoint location set; the
caller chooses the trigger and starts the query. No job sets a watermark, so late rows are never
dropped. Micro-batches are idempotent, so a job can be stopped and restarted at any time.
"""
