"""DataFrame operators that keep partitions balanced when data is skewed by key or location."""
