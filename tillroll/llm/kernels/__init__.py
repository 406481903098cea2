"""NumPy kernels that run inside Spark tasks on pre-grouped, size-bounded blocks of data."""
