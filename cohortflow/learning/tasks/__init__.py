"""NumPy routines that run inside Spark tasks on Arrow batches of sparse samples."""
