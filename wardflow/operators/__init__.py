"""Table-level operators: cleaning, quality checks, lookups, summaries, deliveries."""
