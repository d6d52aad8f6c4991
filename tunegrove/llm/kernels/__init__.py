"""Task-level kernels for one bounded batch or group. Operators handle partitioning and shuffles."""
