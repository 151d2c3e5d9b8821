"""Structured Streaming jobs that drain the planning queues."""
