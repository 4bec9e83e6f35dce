"""Incremental loads that apply a new delivery to existing tables without a full rebuild.

Every step is idempotent and safe to retry after a crash.
"""
