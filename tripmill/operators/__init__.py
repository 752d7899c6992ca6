"""DataFrame transformations for building trips from raw records, rollups and merges."""
