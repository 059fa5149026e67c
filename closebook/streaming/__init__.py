"""Restartable Structured Streaming jobs that update tables incrementally.

These jobs must not drop late data, so watermarks cannot be used to bound executor state. State that would grow with
the data is stored in the output tables instead: each micro-batch is reduced by key and merged in, and every merge is
idempotent on replay.
"""
