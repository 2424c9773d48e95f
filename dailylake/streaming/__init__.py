"""Structured Streaming jobs. Each restarts from its checkpoint without losing or duplicating rows."""
