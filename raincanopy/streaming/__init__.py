"""Structured Streaming versions of the incremental loads.

Each stream writes every micro-batch to its own ``batch_id=N`` folder with
overwrite, so a batch replayed after a restart replaces its own output and
is never merged twice.  The current state is then one aggregation over the
batch folders and the stored table: the latest row per key wins.
"""
