"""Structured Streaming versions of the ingest jobs.

Each job reads a raw ledger folder as a file stream, keeps its progress in a
checkpoint folder, and writes every micro-batch idempotently (keyed by the
batch id or by the load run), so a restart from the checkpoint neither loses
nor repeats work.
"""
