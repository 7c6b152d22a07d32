"""Structured Streaming jobs that keep the migration tables up to date while the legacy system is still in use.

Every `start_...` function returns a running query. Without an `interval`, the query processes all available files
and stops. When restarted with the same target, it resumes from its checkpoint.

Changes can arrive arbitrarily late and must still be processed, so no job sets a watermark. State is kept narrow
and on disk: individual values in RocksDB, and the event history in Parquet. It is retained from the backup until
go-live, when the streams are shut down.
"""
