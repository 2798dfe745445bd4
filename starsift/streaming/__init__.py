"""Structured Streaming versions of the jobs.

Each function takes streaming DataFrames and a warehouse and returns a writer, on which the caller
sets a trigger and calls ``start``. Checkpoints are stored in the warehouse, so the same call
resumes after a restart. Reviews arrive months late and some are dated decades in the future, so
no query uses a watermark to drop late data.
"""
