"""DataFrame operators: decoding, deduplication, aggregation and ranking."""
