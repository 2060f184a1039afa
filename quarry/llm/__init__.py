"""Text-corpus jobs for preparing training data: scoring, deduplication, mixing, packing and search."""
