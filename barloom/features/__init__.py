"""Named feature sets, the full model matrix, and the feature store."""
