"""Reusable DataFrame transformations. None of them requires an entire series to fit in a single task."""
