"""Structured Streaming jobs over the order-line and customer feeds."""
