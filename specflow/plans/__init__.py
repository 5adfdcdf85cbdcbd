"""Composite jobs: extract, transform and stage, check, and load."""
