"""Structured Streaming jobs: ad-click ingestion and aggregates, live session state.

Every query keeps a checkpoint, so a stop and restart neither loses nor repeats
input.  Keyed results are maintained as an upsert log: each micro-batch writes
the rows it changed into its own ``batch_id=N`` folder, overwriting it, so a
replayed batch rewrites exactly the same folder; readers take the latest row
per key.
"""
