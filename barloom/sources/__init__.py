"""Readers for market tables and incoming CSV files, and crash-safe table writers."""
