"""Readers for raw JSON and for directories of input tables."""
