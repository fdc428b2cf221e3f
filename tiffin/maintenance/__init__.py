"""Batch jobs that extend, repair or reorganise stored tables without overwriting existing files."""
