"""Multi-step jobs that write tables: catalogue ingest, the report, metric merges."""
