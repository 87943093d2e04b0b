"""DataFrame transformations. Operators take column names as arguments and are independent of storage paths."""
