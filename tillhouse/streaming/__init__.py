"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``start_`` function returns its active queries. Checkpoints are stored under the warehouse
root, so a restarted job resumes where it stopped, and every write is idempotent.
"""
