"""Bronze ingestion from snapshots, batch loads and CDC mirrors. Values stay raw and sources are never modified."""
