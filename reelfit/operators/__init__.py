"""DataFrame transformations: joins, splits, profiles, curves and merges."""
