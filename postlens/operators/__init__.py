"""DataFrame-to-DataFrame operators: ingestion, reports, windows, sentiment."""
