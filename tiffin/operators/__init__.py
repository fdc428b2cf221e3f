"""Reusable DataFrame transformations.

All operators are designed for skewed data, where a single key may hold a large share of the rows.
"""
