"""Synthetic test data, single-machine reference implementations and table comparison helpers."""
