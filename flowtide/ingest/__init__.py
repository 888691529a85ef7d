"""Data ingestion: text export loading, backfill, nightly appends, merges and retention."""
