"""Live results with Structured Streaming: ingest, marts kept current, and
latest-value queries that re-emit their full result after every micro-batch."""
