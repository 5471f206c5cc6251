"""Machine learning models trained on historical marketplace data."""
