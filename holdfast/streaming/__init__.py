"""Structured Streaming jobs over the order logs (see ``jobs``)."""
