"""DataFrame operators: preparation, splitting, perturbation, drift, scoring, metrics and training."""
