"""Data quality checks for the raw files, staging tables and star schema."""
