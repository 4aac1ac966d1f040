"""Structured Streaming jobs that incrementally update stored tables.

Corrections can arrive arbitrarily late, so the jobs use no watermarks and never drop late data. Each job resumes from
its checkpoint, handles replayed batches idempotently, and converges to the same state as its batch counterpart.
"""
