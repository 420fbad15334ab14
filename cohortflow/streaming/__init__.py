"""Structured Streaming jobs.

Each job takes streaming DataFrames and a dedicated :class:`~cohortflow.sources.store.TableStore`,
and returns the running query. With a trigger ``interval`` such as ``"1 minute"`` it runs until
stopped; otherwise it processes the available data and terminates. When restarted on the same store,
it resumes from its checkpoint without losing or duplicating data.

No job sets a watermark, because clinical records can arrive arbitrarily late and must still be
processed.
"""
