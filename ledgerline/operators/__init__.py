"""Reusable relational operators of the pipeline."""
