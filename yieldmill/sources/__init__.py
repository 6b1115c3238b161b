"""Source data readers for Parquet tables, the company list CSV and vendor JSON responses."""
