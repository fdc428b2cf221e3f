"""Operators that turn raw text into training data: extraction, filters, deduplication and mixing.

Each operator has its own module; ``jobs`` applies them to the tables in a directory. Nothing else
in the library depends on this package.
"""
