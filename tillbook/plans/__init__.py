"""Batch jobs that modify persisted state: ingest, merge, load, report, export, and the daily pipeline."""
