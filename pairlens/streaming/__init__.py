"""Structured Streaming jobs that keep the service's tables current.

Each job reads a raw table as a file stream with a declared schema, records
its progress in a checkpoint folder (so a stopped job resumes where it left
off, with no lost or doubled rows), and merges every micro-batch into Parquet
tables with the idempotent rules of :mod:`pairlens.plans.maintained`.
"""
