"""Batch jobs and their DataFrame transformations."""
