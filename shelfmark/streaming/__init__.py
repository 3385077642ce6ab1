"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a ``state_root`` for its checkpoint and state tables. When
restarted with the same roots, it resumes from the checkpoint. Output is independent of batch
boundaries, arrival order and batch replays, and late data is never dropped.
"""
