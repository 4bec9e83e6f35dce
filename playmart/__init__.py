"""A Spark data warehouse for a music app that loads raw JSON into a star schema for reporting."""

__version__ = "0.1.0"
