"""Column expressions. All are native Spark expressions, so none requires a Python worker."""
