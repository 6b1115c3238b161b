"""Data quality checks, source freshness checks and vendor data audits."""
