"""Training sets, models and model monitoring."""
