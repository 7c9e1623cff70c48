"""Column-level helpers: schemas, text analysis, flags, splits, links."""
