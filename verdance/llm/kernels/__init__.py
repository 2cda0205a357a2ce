"""NumPy kernels that operate on a single bounded batch of texts, codes or sizes."""
