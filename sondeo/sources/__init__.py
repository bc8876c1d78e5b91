"""Typed readers, writers and ingest jobs for the household and post tables."""
