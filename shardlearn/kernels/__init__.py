"""NumPy kernels that process rows inside Spark tasks."""
