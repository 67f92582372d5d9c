"""Structured Streaming jobs.

Responses can arrive months late and must never be dropped, so these jobs do not use watermarks. Each takes streaming
DataFrames and a warehouse and returns its running query. Checkpoints are stored in the warehouse, and every write is
tagged with its micro-batch ID, so a restarted job neither loses nor duplicates rows.
"""
