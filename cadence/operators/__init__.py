"""Table-to-table jobs: normalisers per platform, merges, the cross-platform dedup."""
