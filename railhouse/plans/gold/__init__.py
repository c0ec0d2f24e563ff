"""Precomputed aggregates that let reports avoid scanning the fact table."""
