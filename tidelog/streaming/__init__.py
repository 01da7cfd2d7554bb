"""Structured Streaming versions of the operators, and replay of stored logs through them."""
