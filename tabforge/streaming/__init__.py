"""Structured Streaming versions of the ingest, feature, counting and scoring jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off.  Outputs are written per micro-batch into a
folder named after the batch id; a replayed batch overwrites its own folder,
which makes every sink idempotent without a transactional table format.
"""
