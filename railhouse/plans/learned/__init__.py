"""Machine learning models trained on events and evaluated on held-out data."""
