"""ETL pipelines that load raw JSON into staging, and staging into the star schema."""
