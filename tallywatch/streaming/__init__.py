"""Incrementally update the marts, dimensions and alert log with Structured Streaming.

Each function takes streaming DataFrames with the declared schemas and a store, and returns started
queries. Checkpoints are saved in the store and every write is idempotent, so a query can be stopped
and restarted at any point without losing or duplicating data.

Lateness is determined from each row alone, so results do not depend on micro-batch boundaries or
arrival order. Processing is most efficient when rows arrive in ``loaded_at`` order.
"""
