"""Idempotent batch jobs. Rerunning an interrupted job gives the same outputs as a clean run."""
