"""Table operators: staging, dimensions, key numbering, fact resolution and deduplication."""
