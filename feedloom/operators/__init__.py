"""DataFrame transformations for validation, merging, deduplication, ID assignment and cleaning."""
