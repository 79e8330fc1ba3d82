"""Structured Streaming jobs.

Each job takes its input streams and tables and returns a ``DataStreamWriter`` for ``runner`` to
start. Jobs do not use watermarks, because late data must never be dropped, and each can restart
from its checkpoint without losing or duplicating rows. As with Spark's file sink, committed batches
are identified by batch ID, so a table and its checkpoint must be kept or deleted together.
"""
