"""Executor-side code for processing Arrow batches. Imports nothing from the rest of the library."""
