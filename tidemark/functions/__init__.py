"""Column-expression building blocks: time buckets and planar geometry."""
