"""Per-series numerical models, run inside Spark tasks on batches of series."""
