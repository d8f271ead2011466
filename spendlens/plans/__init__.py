"""Batch jobs. Each reads tables, applies operators and stores the result in a warehouse.

Every job is idempotent and can be restarted after a failure at any point without duplicating or losing data.
"""
