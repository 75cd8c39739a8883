"""DataFrame transforms. Row-wise transforms support both batch and streaming DataFrames."""
