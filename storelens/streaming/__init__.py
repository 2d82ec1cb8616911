"""Structured Streaming jobs over the order and order-line exports."""
