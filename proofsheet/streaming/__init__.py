"""Structured Streaming jobs that incrementally update stored tables.

Edits and exports arrive days late and must not be dropped, so there are no watermarks. Stateful jobs keep one small row
of state per key seen, and results do not depend on arrival order or micro-batch boundaries.
"""
