"""Batch jobs. Each reads input paths, writes output paths, logs a summary and returns its main table as written."""
