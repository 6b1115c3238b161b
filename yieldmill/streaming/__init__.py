"""Structured Streaming jobs that incrementally update stored tables as new data arrives.

The vendor corrects years-old data and delivers rows days late, and none of it may be dropped, so
no job sets a watermark. Fixed-size aggregates per key are kept in Spark's state store. When a late
row affects adjacent rows, the job recomputes the affected keys from an append-only table of
ingested records, reading only the month partitions or ticker buckets that contain them.
"""
