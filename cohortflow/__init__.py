"""Cohort statistics, event-history features and mortality prediction on Apache Spark.

``functions``  column expressions
``sources``    readers, writers and table storage
``operators``  DataFrame transformations for cohorts, features, scores and metrics
``learning``   logistic regression training and model selection
``plans``      batch jobs that read input directories and write output directories
``streaming``  incremental versions of those jobs using Structured Streaming
``queries``    named queries that run each job on a directory of Parquet tables
"""

__version__ = "0.1.0"
