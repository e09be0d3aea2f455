"""Low-review risk model: feature tables, exact preprocessing, MLlib models, metrics."""
