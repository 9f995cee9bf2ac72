"""Structured Streaming jobs that update outputs as files and feed records arrive.

Each `start_...` function returns the running query. When restarted from the same checkpoint, it
resumes without losing or duplicating rows. By default it processes all available data and stops;
with `every="1 minute"`, it keeps running at that trigger interval.
"""
