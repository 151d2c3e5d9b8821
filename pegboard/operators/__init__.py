"""Reusable DataFrame operators: deduplication, FIFO intervals, splits, merges."""
