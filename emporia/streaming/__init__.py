"""Keyed tables on shared storage and the Structured Streaming jobs that maintain them."""
