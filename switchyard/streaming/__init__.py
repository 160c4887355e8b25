"""Structured Streaming forms of the incremental jobs.

Every stream keeps a checkpoint, so a restart resumes where it stopped
without losing or repeating input.  Sinks are written idempotently per
micro-batch id (a replayed batch overwrites its own output), and readers
combine the batches into the current result.
"""
