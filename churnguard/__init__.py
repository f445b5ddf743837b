"""churnguard: Spark jobs that prepare customer extracts, train and score churn
models, and watch their inputs and scores for drift."""

__version__ = "0.1.0"
