"""Replay of stored batches as streams, per-batch word counts, table sinks and online k-means."""
