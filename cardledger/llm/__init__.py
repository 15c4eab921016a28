"""Text corpus operators for training data: deduplication, search, filtering, extraction and encoding."""
