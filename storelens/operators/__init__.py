"""Reusable DataFrame operators built from Spark's relational primitives."""
