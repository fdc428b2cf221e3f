"""Data sinks: append-only event tables and keyed tables that support upserts."""
