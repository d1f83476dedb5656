"""Training data preparation for text corpora: filtering, deduplication, mixing, scoring and encoding."""
