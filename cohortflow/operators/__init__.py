"""DataFrame transformations for cohorts, features, scores and metrics."""
