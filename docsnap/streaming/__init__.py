"""Structured Streaming jobs: changelog maintenance, response ingestion and
crawl health.  Each keeps its state between micro-batches as versioned
Parquet tables keyed by batch id, so a batch replayed after a failure
rewrites the same partitions instead of adding rows."""
