"""Structured Streaming jobs that incrementally update stored tables.

Results can arrive decades late and must still be included, so no watermarks are used. Each job produces the same
table as its batch counterpart, regardless of arrival order, micro-batch boundaries and restarts.
"""
