"""Readers and writers: declared-schema scans, CSV ingest and export, the
published-table store and the durable review-decision store."""
