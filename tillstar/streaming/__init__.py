"""Structured Streaming jobs that incrementally update tables.

The feeds contain duplicates and events that arrive weeks late, with no upper bound on the delay. A watermark
would drop late events, so the jobs do not use one. Results are independent of arrival order and micro-batch
boundaries, and state is stored on disk with a fixed size per key.
"""
