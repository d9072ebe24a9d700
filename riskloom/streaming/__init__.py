"""Structured Streaming jobs that keep stored tables up to date.

Each job is a class backed by a folder. Its ``writer`` takes a streaming DataFrame and returns a
``DataStreamWriter`` for the caller to set a trigger on and start, and its ``read`` returns the current table.
Each class has a companion function that replays a stored table through it to backfill a new job.
"""
