"""Storage for job output and progress, as Parquet folders on any Hadoop file system."""
