"""Reusable DataFrame transformations and model training steps, independent of I/O paths."""
