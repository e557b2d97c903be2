"""Row-level building blocks: Spark SQL expressions and NumPy kernels for Arrow batches."""
