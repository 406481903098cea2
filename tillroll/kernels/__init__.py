"""NumPy kernels that run inside tasks, on batches whose size Spark has already bounded."""
