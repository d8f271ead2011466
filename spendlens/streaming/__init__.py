"""Structured Streaming jobs that update warehouse tables as records arrive.

Each job takes a streaming DataFrame and a warehouse, and returns its active queries. Checkpoints and aggregation
state are stored in the warehouse, and every sink is idempotent on batch replay, so jobs can be restarted safely.
"""
